"""The feature table as a plan: fit statistics, project features, run jobs."""

from spark_features.plans.features import (
    DEFAULT_CATEGORIES,
    DISCOVERED_SPEC,
    DISTRIBUTED_SPEC,
    EXACT_SPEC,
    FeatureSpec,
    FeatureStats,
    MissingColumnError,
    build_features,
    feature_columns,
    fit,
    require_columns,
    transform,
)
from spark_features.plans.jobs import RunSummary, run, run_both, run_distributed, run_single_file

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
    "feature_columns",
    "fit",
    "require_columns",
    "run",
    "run_both",
    "run_distributed",
    "run_single_file",
    "transform",
]
