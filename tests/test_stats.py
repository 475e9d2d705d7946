"""Statistics: exact quantiles by refinement, sketch rank bounds, moments, vocabularies."""

import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_features.operators import stats


def brute_quantile(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    h = (len(xs) - 1) * p
    k = int(math.floor(h))
    frac = h - k
    if frac > 0 and k + 1 < len(xs) and xs[k + 1] != xs[k]:
        return xs[k] + frac * (xs[k + 1] - xs[k])
    return xs[k]


def frame(spark, values):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double").repartition(4)


@pytest.mark.parametrize("buckets", [2, 3, 16, 1 << 16])
@pytest.mark.parametrize("p", [0.0, 0.05, 0.5, 0.95, 1.0])
def test_exact_quantile_matches_brute_force(spark, buckets, p):
    rng = random.Random(7)
    values = [rng.uniform(-1e6, 1e6) for _ in range(300)]
    values += [rng.choice([0.0, -0.0, 1.5, 1.5, 1e-300, -1e300, 1e300]) for _ in range(40)]
    values += [None, float("nan"), None]
    n, got = stats.exact_quantiles(frame(spark, values), ["x"], p, buckets=buckets)["x"]
    assert n == 340
    assert got == brute_quantile(values, p)


def test_exact_quantile_many_ties_and_small_inputs(spark):
    for values in ([3.0], [2.0, 2.0, 2.0, 2.0, 9.0], [None, float("nan")], [], [5.0, 1.0]):
        n, got = stats.exact_quantiles(frame(spark, values), ["x"], 0.95, buckets=2)["x"]
        assert n == len([v for v in values if v is not None and not math.isnan(v)])
        assert got == brute_quantile(values, 0.95)


def test_exact_quantiles_of_several_columns_share_passes(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=500), rng.exponential(size=500)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = stats.exact_quantiles(df, {"a": F.col("a"), "b": F.col("b") * 2}, 0.9, buckets=4)
    assert got["a"] == (500, brute_quantile(list(a), 0.9))
    assert got["b"] == (500, brute_quantile(list(b * 2), 0.9))


def test_sketch_within_rank_band(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.exponential(50, size=20000), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(8)
    r = stats.quantiles(df, ["x"], 0.95, exact=False, approx=True)["x"]
    n, t = r.n, r.approx
    xs = np.sort(values)
    lo_rank = int(np.searchsorted(xs, t, side="left")) + 1
    hi_rank = int(np.searchsorted(xs, t, side="right"))
    target = 0.95 * n
    assert t in set(values)
    assert min(abs(r_ - target) for r_ in range(lo_rank, hi_rank + 1)) <= 0.001 * n + 1


def test_moments_skip_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),), (6.0,)], "x double")
    m = stats.moments(df, ["x"])["x"]
    assert m.n == 3 and m.mean == pytest.approx(3.0) and m.sd == pytest.approx(math.sqrt(7.0))
    assert (m.min, m.max) == (1.0, 6.0)


def test_describe_columns(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (5, float("nan"))], "a bigint, b double")
    rows = {r["column_name"]: r for r in stats.describe_columns(df, ["a", "b"]).collect()}
    assert rows["a"]["n"] == 3 and rows["a"]["mean"] == 3.0 and rows["a"]["sd"] == 2.0
    assert rows["b"]["n"] == 1 and rows["b"]["sd"] is None and rows["b"]["min_value"] == 2.0


def test_vocabulary_exact_and_sorted(spark):
    values = ["food", "food ", " food", "Food", "", "café", "food ", None, "food"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert stats.vocabulary(df, "c") == sorted({v for v in values if v is not None})


def test_vocabulary_limit(spark):
    df = spark.range(0, 50).select(F.col("id").cast("string").alias("c"))
    with pytest.raises(stats.VocabularyTooLargeError, match="50 distinct values.*limit of 10"):
        stats.vocabulary(df, "c", max_categories=10)


@pytest.mark.parametrize("files", [1, 40])
def test_grouped_sketches_keep_both_thresholds_right(spark, files):
    from spark_features import FeatureSpec, fit

    rng = np.random.default_rng(5)
    amounts = np.round(rng.exponential(50, size=20000), 2)
    amounts[:50] = np.nan
    rows = [(i, float(a), "food", 3, 1) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "transaction_id long, amount double, category string, tenure_days long, num_past_txns long")
    path = tempfile.mkdtemp(prefix="grouped-sketch-") + "/in"
    df.repartition(files).write.parquet(path)
    df = spark.read.parquet(path)
    fitted = fit(df, FeatureSpec(threshold="exact"), both_thresholds=True)
    valid = np.sort(amounts[~np.isnan(amounts)])
    assert fitted.n_rows == 20000 and fitted.n_amounts == len(valid)
    assert fitted.mean == pytest.approx(valid.mean(), rel=1e-12)
    assert fitted.sd == pytest.approx(valid.std(ddof=1), rel=1e-12)
    assert fitted.p95_exact == brute_quantile(list(valid), 0.95)
    t = fitted.p95_approx
    lo = int(np.searchsorted(valid, t, side="left")) + 1
    hi = int(np.searchsorted(valid, t, side="right"))
    assert lo <= hi and min(abs(r - 0.95 * len(valid)) for r in range(lo, hi + 1)) <= 0.001 * len(valid) + 1
    approx_only = stats.quantiles(df, ["amount"], 0.95, exact=False, approx=True)["amount"]
    assert approx_only.n == len(valid) and approx_only.exact is None
    assert approx_only.approx in set(valid)


def test_exact_quantile_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    doubles = st.one_of(
        st.floats(allow_nan=False, allow_infinity=False, width=64),
        st.sampled_from([0.0, -0.0, 1.0, 1.0, 2.5, -7.0]),
        st.none(),
    )

    @settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
    @given(values=st.lists(doubles, min_size=0, max_size=60), p=st.sampled_from([0.0, 0.3, 0.95, 1.0]), buckets=st.sampled_from([2, 5, 64]))
    def check(values, p, buckets):
        n, got = stats.exact_quantiles(frame(spark, values), ["x"], p, buckets=buckets)["x"]
        assert n == len([v for v in values if v is not None])
        assert got == brute_quantile(values, p)

    check()


def test_exact_quantile_with_infinities(spark):
    values = [float("-inf"), -3.0, 0.5, 2.0, 2.0, 7.5, 1e200, float("inf"), float("inf")]
    for p in (0.0, 0.1, 0.5, 0.8, 0.95, 1.0):
        for buckets in (2, 4096):
            n, got = stats.exact_quantiles(frame(spark, values), ["x"], p, buckets=buckets)["x"]
            want = brute_quantile(values, p)
            assert n == len(values)
            assert got == want or (math.isnan(got) and math.isnan(want))


def test_exact_quantile_of_subnormal_values(spark):
    rng = random.Random(3)
    values = [rng.uniform(0, 1e-310) for _ in range(400)] + [0.0, 5e-324]
    for p in (0.05, 0.5, 0.95):
        n, got = stats.exact_quantiles(frame(spark, values), ["x"], p, buckets=16)["x"]
        assert n == len(values) and got == brute_quantile(values, p)


def test_equal_values_have_no_deviation(spark):
    from spark_features import EXACT_SPEC, fit

    df = spark.range(0, 412, 1, 4).selectExpr("id AS transaction_id", "13.53D AS amount", "'food' AS category", "3L AS tenure_days", "1L AS num_past_txns")
    assert stats.moments(df, ["amount"])["amount"].sd == 0
    assert fit(df, EXACT_SPEC).sd == 0
