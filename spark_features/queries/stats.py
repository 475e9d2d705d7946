"""Statistic queries over a folder of transaction tables.

Global aggregates run as partial aggregates in every task and a final merge
of one row per task; no transaction row is shuffled. Results computed on
the driver from a few scalars are returned as one-row DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.functions.columns import safe_ratio, valid_double
from spark_features.operators import stats
from spark_features.plans.features import FeatureSpec, fit
from spark_features.queries.tables import txns

# Numeric measure columns of the main delivery.
MEASURE_COLUMNS = (
    "amount",
    "age",
    "tenure_days",
    "num_past_txns",
    "avg_past_amount",
    "is_international",
    "hour_of_day",
    "day_of_week",
    "label",
)

# Every row counted.
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM txns"

# Mean of valid amounts.
MEAN_AMOUNT_SQL = "SELECT avg(CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END) AS mean_amount FROM txns"

# Count and sample deviation of valid amounts.
SD_AMOUNT_SQL = """
SELECT count(va) AS n_amounts, stddev_samp(va) AS sd_amount
FROM (SELECT CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS va FROM txns)
"""

# Count and exact interpolated 95th percentile of valid amounts.
P95_AMOUNT_SQL = """
SELECT count(va) AS n_amounts, quantile_cont(va, 0.95) AS p95_amount
FROM (SELECT CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS va FROM txns)
"""

# Distinct categories with their 1-based rank in code-point order.
CATEGORY_VOCABULARY_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM txns WHERE category IS NOT NULL)
"""

# Count, mean, sample deviation and extremes of every measure column.
MEASURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT CASE WHEN isfinite(d) OR isinf(d) THEN d END AS x FROM (SELECT CAST({c} AS DOUBLE) AS d FROM txns))"""
    for c in MEASURE_COLUMNS
)

# Exact 95th percentiles of the two per-tenure ratios where they are defined.
RATIO_P95_SQL = """
WITH r AS (
  SELECT CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END / NULLIF(tenure_days + 1, 0) AS apt,
         num_past_txns / NULLIF(tenure_days + 1, 0) AS vel
  FROM txns)
SELECT 'amount_per_tenure' AS feature, count(apt) AS n, quantile_cont(apt, 0.95) AS p95 FROM r
UNION ALL
SELECT 'txn_velocity' AS feature, count(vel) AS n, quantile_cont(vel, 0.95) AS p95 FROM r
"""


def agg_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of transaction rows, repeats and NULL rows included."""
    return stats.row_count(txns(spark, folder))


def agg_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the valid amounts."""
    return txns(spark, folder).agg(F.avg(valid_double("amount")).alias("mean_amount"))


def agg_stddev_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sample standard deviation of the valid amounts."""
    x = valid_double("amount")
    return txns(spark, folder).agg(F.count(x).alias("n_amounts"), stats.sample_deviation(x).alias("sd_amount"))


def agg_quantile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact interpolated 95th percentile of the valid amounts."""
    n, value = stats.exact_quantiles(txns(spark, folder), ["amount"], 0.95)["amount"]
    return spark.createDataFrame([(n, value)], "n_amounts bigint, p95_amount double")


def agg_quantile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sketched 95th percentile of the valid amounts, in one scan."""
    q = stats.quantiles(txns(spark, folder), ["amount"], 0.95, exact=False, approx=True, relative_error=0.001)
    return spark.createDataFrame([(q["amount"].n, q["amount"].approx)], "n_amounts bigint, p95_amount_approx double")


def agg_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null categories with their code-point-order position."""
    return stats.vocabulary_table(txns(spark, folder), "category")


def fit_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every statistic the feature tables need, as one row."""
    fitted = fit(txns(spark, folder), FeatureSpec(threshold="exact", categories=None), both_thresholds=True)
    return spark.createDataFrame(
        [
            (
                fitted.n_rows,
                fitted.n_amounts,
                fitted.mean,
                fitted.sd,
                fitted.p95_exact,
                fitted.p95_approx,
                list(fitted.vocabulary),
            )
        ],
        "n_rows bigint, n_amounts bigint, amount_mean double, amount_sd double, "
        "p95_exact double, p95_approx double, vocabulary array<string>",
    )


def agg_moments_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every measure column, one pass."""
    return stats.describe_columns(txns(spark, folder), list(MEASURE_COLUMNS))


def quantile_exact_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 95th percentiles of the two per-tenure ratios (nearly all distinct)."""
    result = stats.exact_quantiles(
        txns(spark, folder),
        {
            "amount_per_tenure": safe_ratio("amount", "tenure_days"),
            "txn_velocity": safe_ratio("num_past_txns", "tenure_days"),
        },
        0.95,
    )
    return spark.createDataFrame(
        [(name, n, value) for name, (n, value) in result.items()], "feature string, n bigint, p95 double"
    )


def high_value_flag_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds of both 95th-percentile rules and how many flags they split."""
    t = txns(spark, folder)
    fitted = fit(t, FeatureSpec(threshold="exact"), both_thresholds=True)
    t_exact, t_approx = fitted.p95_exact, fitted.p95_approx
    x = valid_double("amount")
    if t_exact is None or t_approx is None:
        return spark.createDataFrame(
            [(t_exact, t_approx, 0, 0, 0)],
            "t_exact double, t_approx double, flagged_exact bigint, flagged_approx bigint, rows_differ bigint",
        )
    low, high = min(t_exact, t_approx), max(t_exact, t_approx)
    return t.agg(
        F.lit(t_exact).alias("t_exact"),
        F.lit(t_approx).alias("t_approx"),
        F.count_if(x > F.lit(t_exact)).alias("flagged_exact"),
        F.count_if(x > F.lit(t_approx)).alias("flagged_approx"),
        F.count_if((x > F.lit(low)) & (x <= F.lit(high))).alias("rows_differ"),
    )
