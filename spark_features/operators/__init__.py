"""DataFrame operators: statistics, one-hot encoding, standardisation, partition layout."""

from spark_features.operators.partitioning import partition_sizes, rebalance
from spark_features.operators.stats import (
    Moments,
    VocabularyTooLargeError,
    describe_columns,
    exact_quantiles,
    moments,
    row_count,
    vocabulary,
    vocabulary_table,
)

__all__ = [
    "Moments",
    "VocabularyTooLargeError",
    "describe_columns",
    "exact_quantiles",
    "moments",
    "partition_sizes",
    "rebalance",
    "row_count",
    "vocabulary",
    "vocabulary_table",
]
