"""Feature queries over a folder of transaction tables.

Each query takes ``(spark, folder)`` and returns a DataFrame; statistics are
fitted eagerly with a few small aggregates, the features themselves stay a
lazy projection over the full table. Where a result is fully determined, a
DuckDB statement over views ``txns``, ``txn_late`` and ``category_list``
that computes the same rows sits beside the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_features.functions.columns import above, log1p_feature, safe_ratio, zscore
from spark_features.operators import stats
from spark_features.operators.project import append_columns, one_hot, standardize
from spark_features.plans.features import (
    DEFAULT_CATEGORIES,
    DISCOVERED_SPEC,
    DISTRIBUTED_SPEC,
    EXACT_SPEC,
    build_features,
    fit,
    transform,
)
from spark_features.queries.tables import category_vocabulary, txn_late, txns
from spark_features.sources.parquet import union_all

# Input columns of the main delivery other than category, in stored order.
TXN_COLUMNS = (
    "transaction_id, user_id, amount, age, tenure_days, num_past_txns, avg_past_amount, "
    "is_international, hour_of_day, day_of_week, label, txn_ts, ingest_ts"
)
# Input columns of the late delivery other than category, in stored order.
LATE_COLUMNS = (
    "transaction_id, txn_ts, user_id, amount, channel, age, tenure_days, num_past_txns, "
    "is_international, hour_of_day, day_of_week, label, ingest_ts"
)


def _features_sql(
    source: str, stats_source: str, columns: str, *, flag_zero: bool = False, indicators: bool = True
) -> str:
    flag = "COALESCE(CAST(va > s.t AS INTEGER), 0)" if flag_zero else "CAST(va > s.t AS INTEGER)"
    one_hot = "".join(
        f",\n       CAST(category = '{c}' AS INTEGER) AS cat_{c}" for c in DEFAULT_CATEGORIES
    ) if indicators else ""
    return f"""
WITH v AS (SELECT *, CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS va FROM {source}),
fit AS (SELECT CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS va FROM {stats_source}),
s AS (SELECT avg(va) AS m, stddev_samp(va) AS sd, quantile_cont(va, 0.95) AS t FROM fit)
SELECT {columns},
       CASE WHEN va > -1 THEN ln(1 + va) END AS amount_log,
       (va - s.m) / NULLIF(s.sd, 0) AS amount_zscore,
       va / NULLIF(tenure_days + 1, 0) AS amount_per_tenure,
       {flag} AS high_value_flag,
       num_past_txns / NULLIF(tenure_days + 1, 0) AS txn_velocity{one_hot}
FROM v, s
"""


# ln(1 + amount) per transaction.
LOG1P_FEATURE_SQL = """
SELECT transaction_id, amount,
       CASE WHEN (isfinite(amount) OR isinf(amount)) AND amount > -1 THEN ln(1 + amount) END AS amount_log
FROM txns
"""

# Amount z-score against the whole table's mean and sample deviation.
ZSCORE_FEATURE_SQL = """
WITH v AS (SELECT transaction_id, amount, CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS va FROM txns),
s AS (SELECT avg(va) AS m, stddev_samp(va) AS sd FROM v)
SELECT transaction_id, amount, (va - s.m) / NULLIF(s.sd, 0) AS amount_zscore FROM v, s
"""

# amount / (tenure_days + 1), NULL on a zero divisor.
AMOUNT_PER_TENURE_SQL = """
SELECT transaction_id, amount, tenure_days,
       CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END / NULLIF(tenure_days + 1, 0) AS amount_per_tenure
FROM txns
"""

# num_past_txns / (tenure_days + 1), true division.
TXN_VELOCITY_SQL = """
SELECT transaction_id, num_past_txns, tenure_days,
       num_past_txns / NULLIF(tenure_days + 1, 0) AS txn_velocity
FROM txns
"""

# Flag above the exact interpolated 95th percentile; invalid amounts give 0.
HIGH_VALUE_EXACT_SQL = """
WITH v AS (SELECT transaction_id, amount, CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS va FROM txns),
s AS (SELECT quantile_cont(va, 0.95) AS t FROM v)
SELECT transaction_id, amount, COALESCE(CAST(va > s.t AS INTEGER), 0) AS high_value_flag FROM v, s
"""

# One indicator per category_list value, in position order.
ONE_HOT_FIXED_SQL = """
SELECT transaction_id,
       CAST(category = 'entertainment' AS INTEGER) AS cat_entertainment,
       CAST(category = 'food' AS INTEGER) AS cat_food,
       CAST(category = 'health' AS INTEGER) AS cat_health,
       CAST(category = 'shopping' AS INTEGER) AS cat_shopping,
       CAST(category = 'travel' AS INTEGER) AS cat_travel
FROM txns
"""

# Three row-local features appended to all input columns.
APPEND_FEATURES_SQL = """
SELECT *,
       CASE WHEN (isfinite(amount) OR isinf(amount)) AND amount > -1 THEN ln(1 + amount) END AS amount_log,
       CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END / NULLIF(tenure_days + 1, 0) AS amount_per_tenure,
       num_past_txns / NULLIF(tenure_days + 1, 0) AS txn_velocity
FROM txns
"""

# The main delivery without its category column.
DROP_CATEGORY_SQL = f"SELECT {TXN_COLUMNS} FROM txns"

# Late delivery scored with statistics fitted on the main delivery.
LATE_SCORED_WITH_MAIN_STATS_SQL = _features_sql("txn_late", "txns", LATE_COLUMNS)

# Both deliveries stacked by name, statistics over the combined amounts.
MERGED_FEATURES_SQL = _features_sql(
    "(SELECT * FROM txns UNION ALL BY NAME SELECT * FROM txn_late)",
    "(SELECT * FROM txns UNION ALL BY NAME SELECT * FROM txn_late)",
    TXN_COLUMNS + ", channel",
)

# Z-scores of five numeric columns against their own moments.
STANDARDIZED_COLUMNS_SQL = """
WITH v AS (SELECT transaction_id,
                  CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END AS a,
                  CASE WHEN isfinite(avg_past_amount) OR isinf(avg_past_amount) THEN avg_past_amount END AS p,
                  CAST(age AS DOUBLE) AS g, CAST(tenure_days AS DOUBLE) AS d,
                  CAST(num_past_txns AS DOUBLE) AS k
           FROM txns),
s AS (SELECT avg(a) ma, stddev_samp(a) sa, avg(p) mp, stddev_samp(p) sp, avg(g) mg, stddev_samp(g) sg,
             avg(d) md, stddev_samp(d) sd, avg(k) mk, stddev_samp(k) sk FROM v)
SELECT transaction_id,
       (a - ma) / NULLIF(sa, 0) AS amount_zscore,
       (p - mp) / NULLIF(sp, 0) AS avg_past_amount_zscore,
       (g - mg) / NULLIF(sg, 0) AS age_zscore,
       (d - md) / NULLIF(sd, 0) AS tenure_days_zscore,
       (k - mk) / NULLIF(sk, 0) AS num_past_txns_zscore
FROM v, s
"""

# The feature table with the exact threshold and the fixed vocabulary.
FEATURE_TABLE_EXACT_SQL = _features_sql("txns", "txns", TXN_COLUMNS)

# The numeric features of the discovered-vocabulary table, whose flag is 0 for
# invalid amounts; its map column is checked separately.
DISCOVERED_TABLE_NUMERIC_SQL = _features_sql("txns", "txns", TXN_COLUMNS, flag_zero=True, indicators=False)


def feature_log1p(spark: SparkSession, folder: str) -> DataFrame:
    """``amount_log = ln(1 + amount)`` for every transaction; NULL at or below -1."""
    return txns(spark, folder).select("transaction_id", "amount", log1p_feature("amount").alias("amount_log"))


def feature_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Amount z-score against the whole table's mean and sample deviation."""
    t = txns(spark, folder)
    m = stats.moments(t, ["amount"])["amount"]
    return t.select("transaction_id", "amount", zscore("amount", m.mean, m.sd).alias("amount_zscore"))


def feature_amount_per_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """``amount / (tenure_days + 1)``; NULL when undefined, never an error on a zero divisor."""
    return txns(spark, folder).select(
        "transaction_id", "amount", "tenure_days", safe_ratio("amount", "tenure_days").alias("amount_per_tenure")
    )


def feature_txn_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Past transactions per day of tenure, ``num_past_txns / (tenure_days + 1)``."""
    return txns(spark, folder).select(
        "transaction_id",
        "num_past_txns",
        "tenure_days",
        safe_ratio("num_past_txns", "tenure_days").alias("txn_velocity"),
    )


def feature_high_value_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Flag amounts strictly above the exact interpolated 95th percentile.

    Invalid amounts, and every row when no amount is valid, get 0.
    """
    t = txns(spark, folder)
    threshold = stats.exact_quantiles(t, ["amount"], 0.95)["amount"][1]
    return t.select(
        "transaction_id", "amount", above("amount", threshold, null_as_zero=True).alias("high_value_flag")
    )


def feature_high_value_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Flag amounts above a sketched 95th percentile (relative rank error 0.001).

    Invalid amounts get NULL.
    """
    t = txns(spark, folder)
    threshold = stats.quantiles(t, ["amount"], 0.95, exact=False, approx=True, relative_error=0.001)["amount"].approx
    return t.select("transaction_id", "amount", above("amount", threshold).alias("high_value_flag"))


def feature_one_hot_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """``cat_<value>`` per category_list value in position order; category dropped."""
    vocab = category_vocabulary(spark, folder)
    return one_hot(txns(spark, folder).select("transaction_id", "category"), "category", vocab)


def feature_one_hot_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """One ``category_flags`` map entry per distinct category found in the data."""
    return one_hot(
        txns(spark, folder).select("transaction_id", "category"),
        "category",
        None,
        as_map="category_flags",
        null_as_zero=True,
    )


def project_append(spark: SparkSession, folder: str) -> DataFrame:
    """All transaction columns plus three row-local features, in one projection."""
    return append_columns(
        txns(spark, folder),
        [
            ("amount_log", log1p_feature("amount")),
            ("amount_per_tenure", safe_ratio("amount", "tenure_days")),
            ("txn_velocity", safe_ratio("num_past_txns", "tenure_days")),
        ],
    )


def project_drop(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions without their raw category column."""
    return txns(spark, folder).drop("category")


def transform_with_fitted_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score the late delivery with statistics fitted on the main delivery."""
    fitted = fit(txns(spark, folder), EXACT_SPEC)
    return transform(txn_late(spark, folder), fitted, EXACT_SPEC)


def features_merged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table over both deliveries stacked by column name."""
    return build_features(union_all(txns(spark, folder), txn_late(spark, folder)), EXACT_SPEC)


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of five numeric columns from a single aggregate."""
    return standardize(
        txns(spark, folder),
        ["amount", "avg_past_amount", "age", "tenure_days", "num_past_txns"],
        keep=["transaction_id"],
    )


def feature_table_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction's features: exact threshold, fixed vocabulary."""
    return build_features(txns(spark, folder), EXACT_SPEC)


def feature_table_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction's features: sketched threshold, fixed vocabulary."""
    return build_features(txns(spark, folder), DISTRIBUTED_SPEC)


def feature_table_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction's features: exact threshold, discovered vocabulary map,
    0 rather than NULL for invalid amounts and categories."""
    return build_features(txns(spark, folder), DISCOVERED_SPEC)

