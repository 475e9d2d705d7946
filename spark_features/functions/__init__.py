"""Column-level building blocks: features and reproducible random draws."""

from spark_features.functions.columns import (
    above,
    indicator,
    indicator_map,
    log1p_feature,
    safe_ratio,
    valid_double,
    zscore,
)
from spark_features.functions.random import (
    choice,
    exponential,
    hashed_uniform,
    uniform_int,
    weighted_choice,
)

__all__ = [
    "above",
    "choice",
    "exponential",
    "hashed_uniform",
    "indicator",
    "indicator_map",
    "log1p_feature",
    "safe_ratio",
    "uniform_int",
    "valid_double",
    "weighted_choice",
    "zscore",
]
