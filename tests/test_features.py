"""Feature table: the five-row golden table and the edge cases of invalid input."""

import math

import pytest
from pyspark.sql import functions as F

from spark_features import DISCOVERED_SPEC, DISTRIBUTED_SPEC, EXACT_SPEC, FeatureSpec, MissingColumnError, fit, transform
from spark_features.plans.features import build_features

SCHEMA = "transaction_id bigint, amount double, category string, tenure_days bigint, num_past_txns bigint"
GOLDEN = [
    (1, 0.0, "food", 0, 0),
    (2, 10.0, "travel", 1, 1),
    (3, 20.0, "food", 9, 5),
    (4, 30.0, "health", 99, 250),
    (5, 140.0, "shopping", 3649, 365),
]


def rows_by_id(df):
    return {r["transaction_id"]: r.asDict() for r in df.collect()}


def test_golden_exact(spark):
    df = spark.createDataFrame(GOLDEN, SCHEMA)
    fitted = fit(df, EXACT_SPEC)
    assert fitted.mean == pytest.approx(40.0)
    assert fitted.sd == pytest.approx(math.sqrt(3250.0))
    assert fitted.threshold == pytest.approx(118.0)
    out = transform(df, fitted, EXACT_SPEC)
    assert out.columns == [
        "transaction_id", "amount", "tenure_days", "num_past_txns",
        "amount_log", "amount_zscore", "amount_per_tenure", "high_value_flag", "txn_velocity",
        "cat_entertainment", "cat_food", "cat_health", "cat_shopping", "cat_travel",
    ]
    rows = rows_by_id(out)
    expected = {
        1: (0.0, -0.701646, 0.0, 0.0, 0),
        2: (2.397895, -0.526235, 5.0, 0.5, 0),
        3: (3.044522, -0.350823, 2.0, 0.5, 0),
        4: (3.433987, -0.175412, 0.3, 2.5, 0),
        5: (4.948760, 1.754116, 0.038356, 0.1, 1),
    }
    for tid, (log, z, apt, vel, flag) in expected.items():
        r = rows[tid]
        assert r["amount_log"] == pytest.approx(log, abs=1e-6)
        assert r["amount_zscore"] == pytest.approx(z, abs=1e-6)
        assert r["amount_per_tenure"] == pytest.approx(apt, abs=1e-6)
        assert r["txn_velocity"] == pytest.approx(vel, abs=1e-12)
        assert r["high_value_flag"] == flag
        assert r["cat_entertainment"] == 0
    assert rows[1]["cat_food"] == 1 and rows[2]["cat_travel"] == 1 and rows[5]["cat_shopping"] == 1


def test_golden_approx_threshold_is_a_data_value(spark):
    df = spark.createDataFrame(GOLDEN, SCHEMA)
    fitted = fit(df, DISTRIBUTED_SPEC)
    assert fitted.threshold == 140.0
    flags = [r["high_value_flag"] for r in transform(df, fitted, DISTRIBUTED_SPEC).collect()]
    assert flags == [0, 0, 0, 0, 0]


def test_golden_discovered_vocabulary(spark):
    df = spark.createDataFrame(GOLDEN, SCHEMA)
    out = build_features(df, DISCOVERED_SPEC)
    flags = {r["transaction_id"]: r["category_flags"] for r in out.collect()}
    assert sorted(flags[1]) == ["food", "health", "shopping", "travel"]
    assert flags[4] == {"food": 0, "health": 1, "shopping": 0, "travel": 0}
    columns = build_features(df, FeatureSpec(threshold="exact", categories=None)).columns
    assert [c for c in columns if c.startswith("cat_")] == ["cat_food", "cat_health", "cat_shopping", "cat_travel"]


def test_no_rows_keeps_schema(spark):
    df = spark.createDataFrame([], SCHEMA)
    for spec in (EXACT_SPEC, DISTRIBUTED_SPEC):
        out = build_features(df, spec)
        assert out.count() == 0
        assert "cat_travel" in out.columns and "high_value_flag" in out.columns


def test_one_row(spark):
    df = spark.createDataFrame([(1, 7.0, "food", 3, 1)], SCHEMA)
    r = build_features(df, EXACT_SPEC).first()
    assert r["amount_zscore"] is None
    assert r["high_value_flag"] == 0


def test_constant_amounts(spark):
    df = spark.createDataFrame([(i, 5.0, "food", 1, 1) for i in range(3)], SCHEMA)
    out = build_features(df, EXACT_SPEC).collect()
    assert all(r["amount_zscore"] is None and r["high_value_flag"] == 0 for r in out)


def test_null_and_nan_amounts(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "food", 1, 1), (2, 2.0, "food", 1, 1), (3, None, "food", 1, 1), (4, float("nan"), "food", 1, 1)],
        SCHEMA,
    )
    fitted = fit(df, EXACT_SPEC)
    assert fitted.n_amounts == 2
    assert fitted.mean == pytest.approx(1.5)
    assert fitted.sd == pytest.approx(0.707107, abs=1e-6)
    assert fitted.threshold == pytest.approx(1.95)
    rows = rows_by_id(transform(df, fitted, EXACT_SPEC))
    for tid in (3, 4):
        r = rows[tid]
        assert r["amount_log"] is None and r["amount_zscore"] is None
        assert r["amount_per_tenure"] is None and r["high_value_flag"] is None
    zero = FeatureSpec(threshold="exact", flag_null_as_zero=True)
    flags = rows_by_id(transform(df, fit(df, zero), zero))
    assert [flags[i]["high_value_flag"] for i in (1, 2, 3, 4)] == [0, 1, 0, 0]


def test_all_amounts_null(spark):
    df = spark.createDataFrame([(1, None, "food", 1, 1), (2, None, "travel", 2, 2)], SCHEMA)
    for spec in (EXACT_SPEC, DISTRIBUTED_SPEC):
        fitted = fit(df, spec)
        assert fitted.mean is None and fitted.sd is None and fitted.threshold is None
        rows = transform(df, fitted, spec).collect()
        assert all(r["amount_zscore"] is None and r["high_value_flag"] is None for r in rows)


def test_log_domain(spark):
    df = spark.createDataFrame(
        [(1, -1.0, "food", 1, 1), (2, -2.0, "food", 1, 1), (3, -0.5, "food", 1, 1), (4, 1e6, "food", 1, 1)], SCHEMA
    )
    rows = rows_by_id(build_features(df, EXACT_SPEC))
    assert rows[1]["amount_log"] is None and rows[2]["amount_log"] is None
    assert rows[3]["amount_log"] == pytest.approx(math.log(0.5))
    assert rows[4]["amount_log"] == pytest.approx(math.log1p(1e6))


def test_zero_and_null_divisors(spark):
    df = spark.createDataFrame(
        [(1, 5.0, "food", -1, 3), (2, 5.0, "food", None, 3), (3, 5.0, "food", -2, 3), (4, -4.0, "food", 0, None)],
        SCHEMA,
    )
    rows = rows_by_id(build_features(df, EXACT_SPEC))
    assert rows[1]["amount_per_tenure"] is None and rows[1]["txn_velocity"] is None
    assert rows[2]["amount_per_tenure"] is None and rows[2]["txn_velocity"] is None
    assert rows[3]["amount_per_tenure"] == -5.0 and rows[3]["txn_velocity"] == -3.0
    assert rows[4]["amount_per_tenure"] == -4.0 and rows[4]["txn_velocity"] is None


def test_unlisted_and_null_categories(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "other", 1, 1), (2, 2.0, None, 1, 1), (3, 3.0, "Food", 1, 1), (4, 4.0, "food ", 1, 1)], SCHEMA
    )
    rows = rows_by_id(build_features(df, EXACT_SPEC))
    cats = ["cat_entertainment", "cat_food", "cat_health", "cat_shopping", "cat_travel"]
    for tid in (1, 3, 4):
        assert [rows[tid][c] for c in cats] == [0, 0, 0, 0, 0]
    assert [rows[2][c] for c in cats] == [None] * 5
    zero = FeatureSpec(threshold="exact", indicator_null_as_zero=True)
    assert [rows_by_id(build_features(df, zero))[2][c] for c in cats] == [0] * 5
    discovered = rows_by_id(build_features(df, DISCOVERED_SPEC))
    assert discovered[1]["category_flags"] == {"Food": 0, "food ": 0, "other": 1}
    assert discovered[2]["category_flags"] == {"Food": 0, "food ": 0, "other": 0}


def test_case_collision_in_discovered_columns(spark):
    df = spark.createDataFrame([(1, 1.0, "A", 1, 1), (2, 2.0, "a", 1, 1)], SCHEMA)
    with pytest.raises(ValueError, match="cat_A"):
        build_features(df, FeatureSpec(categories=None))
    flags = build_features(df, DISCOVERED_SPEC).first()["category_flags"]
    assert sorted(flags) == ["A", "a"]


def test_repeated_ids_kept(spark):
    df = spark.createDataFrame([(7, 1.0, "food", 1, 1)] * 3 + [(7, 2.0, "travel", 1, 1)], SCHEMA)
    assert build_features(df, EXACT_SPEC).count() == 4


def test_missing_column_named(spark):
    df = spark.createDataFrame(GOLDEN, SCHEMA).drop("tenure_days")
    with pytest.raises(MissingColumnError, match="tenure_days"):
        fit(df, EXACT_SPEC)


def test_feature_replaces_same_named_column(spark):
    df = spark.createDataFrame(GOLDEN, SCHEMA).withColumn("AMOUNT_LOG", F.lit("old"))
    out = build_features(df, EXACT_SPEC)
    assert [c.lower() for c in out.columns].count("amount_log") == 1
    assert dict(out.dtypes)["amount_log"] == "double"


def test_awkward_names_and_values_pass_through(spark):
    df = spark.createDataFrame(GOLDEN, SCHEMA).withColumn("odd.name`x", F.lit(1))
    out = build_features(df, FeatureSpec(threshold="exact", categories=("food", "a.b", "x`y")))
    assert "odd.name`x" in out.columns and "cat_a.b" in out.columns and "cat_x`y" in out.columns
    assert out.count() == 5


def test_all_categories_null_gives_empty_maps(spark):
    df = spark.createDataFrame([(1, 1.0, None, 1, 1), (2, 2.0, None, 1, 1)], SCHEMA)
    out = build_features(df, DISCOVERED_SPEC)
    assert dict(out.dtypes)["category_flags"] == "map<string,int>"
    assert [r["category_flags"] for r in out.collect()] == [{}, {}]


def brute_features(rows, spec):
    """Pure-Python feature rows for (id, amount, category, tenure, past) tuples."""
    valid = sorted(a for _, a, _, _, _ in rows if a is not None and not math.isnan(a))
    n = len(valid)
    mean = sum(valid) / n if n else None
    sd = math.sqrt(sum((x - mean) ** 2 for x in valid) / (n - 1)) if n > 1 else None
    if n:
        h = (n - 1) * spec.quantile
        k = int(math.floor(h))
        nxt = valid[k + 1] if k + 1 < n else valid[k]
        t = valid[k] + (h - k) * (nxt - valid[k]) if nxt != valid[k] else valid[k]
    else:
        t = None
    out = {}
    for tid, a, cat, ten, past in rows:
        ok = a is not None and not math.isnan(a)
        den = None if ten is None or ten + 1 == 0 else ten + 1.0
        flag = None if not ok or t is None else int(a > t)
        if flag is None and spec.flag_null_as_zero:
            flag = 0
        out[tid] = {
            "amount_log": math.log1p(a) if ok and a > -1 else None,
            "amount_zscore": (a - mean) / sd if ok and sd else None,
            "amount_per_tenure": a / den if ok and den is not None else None,
            "high_value_flag": flag,
            "txn_velocity": past / den if past is not None and den is not None else None,
            **{f"cat_{v}": (None if cat is None else int(cat == v)) for v in spec.categories},
        }
    return out


def test_feature_table_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    amount = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, -2.5, 0.0, 5.0, 5.0]),
                       st.floats(-1e6, 1e6, allow_nan=False))
    category = st.one_of(st.none(), st.sampled_from(["food", "travel", "Food", " food", "other", "health"]))
    tenure = st.one_of(st.none(), st.sampled_from([-1, -2, 0, 3]), st.integers(0, 4000))
    past = st.one_of(st.none(), st.integers(0, 500))
    row = st.tuples(amount, category, tenure, past)

    @settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
    @given(rows=st.lists(row, min_size=0, max_size=25), zero=st.booleans())
    def check(rows, zero):
        data = [(i, *r) for i, r in enumerate(rows)]
        spec = FeatureSpec(threshold="exact", flag_null_as_zero=zero)
        got = rows_by_id(build_features(spark.createDataFrame(data, SCHEMA), spec))
        want = brute_features(data, spec)
        assert set(got) == set(want)
        for tid, w in want.items():
            for col, value in w.items():
                g = got[tid][col]
                if value is None or g is None:
                    assert value is None and g is None, (tid, col, g, value)
                else:
                    assert g == pytest.approx(value, rel=1e-9, abs=1e-9), (tid, col, g, value)

    check()


def test_fitted_stats_round_trip(spark, scratch):
    from spark_features.plans.features import load_stats, save_stats

    df = spark.createDataFrame(GOLDEN, SCHEMA)
    fitted = fit(df, FeatureSpec(threshold="exact", categories=None), both_thresholds=True)
    save_stats(spark, fitted, f"{scratch}/stats")
    assert load_stats(spark, f"{scratch}/stats") == fitted
    empty = fit(spark.createDataFrame([], SCHEMA), EXACT_SPEC)
    save_stats(spark, empty, f"{scratch}/empty")
    assert load_stats(spark, f"{scratch}/empty") == empty


def test_discovered_vocabulary_over_the_limit_fails_with_its_count(spark):
    from spark_features.operators.stats import VocabularyTooLargeError

    df = spark.range(0, 1001).select(
        F.col("id").alias("transaction_id"),
        F.lit(1.0).alias("amount"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("category"),
        F.lit(1).cast("long").alias("tenure_days"),
        F.lit(1).cast("long").alias("num_past_txns"),
    )
    with pytest.raises(VocabularyTooLargeError, match="1001 distinct values.*limit of 1000"):
        fit(df, DISCOVERED_SPEC)
