"""Transaction feature engineering on Spark.

Reads transaction tables from Parquet, fits table-wide statistics with a
few small aggregates, and appends model-ready features in one projection:
log amount, amount z-score, per-tenure ratios, a 95th-percentile flag
(exact or sketched) and one-hot category indicators (fixed or discovered
vocabulary). Also writes the results, scores streams with batch-fitted
statistics, and generates reproducible synthetic transactions at any scale.
"""

from spark_features.plans import (
    DEFAULT_CATEGORIES,
    DISCOVERED_SPEC,
    DISTRIBUTED_SPEC,
    EXACT_SPEC,
    FeatureSpec,
    FeatureStats,
    MissingColumnError,
    RunSummary,
    build_features,
    fit,
    run,
    run_both,
    run_distributed,
    run_single_file,
    transform,
)

__all__ = [
    "DEFAULT_CATEGORIES",
    "DISCOVERED_SPEC",
    "DISTRIBUTED_SPEC",
    "EXACT_SPEC",
    "FeatureSpec",
    "FeatureStats",
    "MissingColumnError",
    "RunSummary",
    "build_features",
    "fit",
    "run",
    "run_both",
    "run_distributed",
    "run_single_file",
    "transform",
]
