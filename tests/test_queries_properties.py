"""Queries whose result is not fixed row for row: checked against their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_features.queries import features, stats, storage, synthetic
from tests.helpers import duck


def valid_amounts(folder):
    con = duck(folder)
    return np.sort(
        np.array([r[0] for r in con.sql("SELECT amount FROM txns WHERE isfinite(amount) OR isinf(amount)").fetchall()])
    )


def rank_band_ok(xs, t, p=0.95, eps=0.001):
    n = len(xs)
    lo = int(np.searchsorted(xs, t, side="left")) + 1
    hi = int(np.searchsorted(xs, t, side="right"))
    return lo <= hi and min(abs(r - p * n) for r in range(lo, hi + 1)) <= eps * n + 1


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_sketched_threshold_and_flags(spark, folder):
    xs = valid_amounts(folder)
    r = stats.agg_quantile_approx(spark, folder).first()
    assert r["n_amounts"] == len(xs)
    assert rank_band_ok(xs, r["p95_amount_approx"])
    pdf = features.feature_high_value_approx(spark, folder).toPandas()
    valid = pdf["amount"].notna() & ~np.isnan(pdf["amount"].astype(float))
    assert pdf.loc[~valid, "high_value_flag"].isna().all()
    flagged = pdf.loc[valid & (pdf["high_value_flag"] == 1), "amount"]
    unflagged = pdf.loc[valid & (pdf["high_value_flag"] == 0), "amount"]
    assert flagged.min() > unflagged.max()
    assert rank_band_ok(xs, unflagged.max())


def test_feature_tables_agree_outside_the_band(spark, folder):
    exact = features.feature_table_exact(spark, folder).toPandas()
    approx = features.feature_table_approx(spark, folder).toPandas()
    assert list(exact.columns) == list(approx.columns) and len(exact) == len(approx)
    key = ["transaction_id", "ingest_ts", "amount", "user_id"]
    a = exact.sort_values(key, kind="mergesort").reset_index(drop=True)
    b = approx.sort_values(key, kind="mergesort").reset_index(drop=True)
    xs = valid_amounts(folder)
    n = len(xs)
    low, high = xs[max(0, math.floor(0.95 * n - 0.001 * n) - 2)], xs[min(n - 1, math.ceil(0.95 * n + 0.001 * n) + 1)]
    outside = (a["amount"] < low) | (a["amount"] > high)
    assert (a.loc[outside, "high_value_flag"].fillna(-1) == b.loc[outside, "high_value_flag"].fillna(-1)).all()


def test_discovered_map_laws(spark, folder):
    vocab = [r[0] for r in duck(folder).sql("SELECT DISTINCT category FROM txns WHERE category IS NOT NULL ORDER BY 1").fetchall()]
    pdf = features.feature_one_hot_discovered(spark, folder).toPandas()
    cats = duck(folder).sql("SELECT transaction_id, category FROM txns").df()
    assert len(pdf) == len(cats)
    assert all(sorted(m) == vocab for m in pdf["category_flags"])
    ones = pdf["category_flags"].map(lambda m: sum(m.values()))
    assert ones.value_counts().to_dict() == {
        1: int(cats["category"].notna().sum()),
        **({0: int(cats["category"].isna().sum())} if cats["category"].isna().any() else {}),
    }
    table = features.feature_table_discovered(spark, folder)
    assert table.columns[-1] == "category_flags" and dict(table.dtypes)["high_value_flag"] == "int"
    assert table.where(F.col("high_value_flag").isNull()).count() == 0


def test_fit_feature_stats(spark, folder):
    r = stats.fit_feature_stats(spark, folder).first()
    con = duck(folder)
    want = con.sql(
        "SELECT count(*), count(va), avg(va), stddev_samp(va), quantile_cont(va, 0.95) "
        "FROM (SELECT CASE WHEN isfinite(amount) OR isinf(amount) THEN amount END va FROM txns)"
    ).fetchall()[0]
    assert (r["n_rows"], r["n_amounts"]) == want[:2]
    assert r["amount_mean"] == pytest.approx(want[2], rel=1e-12)
    assert r["amount_sd"] == pytest.approx(want[3], rel=1e-12)
    assert r["p95_exact"] == pytest.approx(want[4], rel=1e-12)
    assert rank_band_ok(valid_amounts(folder), r["p95_approx"])
    vocab = [v[0] for v in con.sql("SELECT DISTINCT category FROM txns WHERE category IS NOT NULL ORDER BY 1").fetchall()]
    assert list(r["vocabulary"]) == vocab


def test_flag_disagreement(spark, folder):
    r = stats.high_value_flag_disagreement(spark, folder).first()
    xs = valid_amounts(folder)
    assert r["flagged_exact"] == int((xs > r["t_exact"]).sum())
    assert r["flagged_approx"] == int((xs > r["t_approx"]).sum())
    assert r["rows_differ"] == abs(r["flagged_exact"] - r["flagged_approx"])
    assert rank_band_ok(xs, r["t_approx"])


def test_rebalance_round_robin(spark, folder):
    pdf = storage.rebalance_round_robin(spark, folder).toPandas().sort_values("partition_id")
    n = duck(folder).sql("SELECT count(*) FROM txns").fetchall()[0][0]
    assert list(pdf["partition_id"]) == list(range(16)) and pdf["rows"].sum() == n
    assert (abs(pdf["rows"] - n / 16) <= 0.1 * n / 16).all()


def test_distributed_job_and_summary(spark, folder):
    n = duck(folder).sql("SELECT count(*) FROM txns").fetchall()[0][0]
    out = storage.features_job_distributed(spark, folder)
    assert out.count() == n and out.columns[-5:] == ["cat_entertainment", "cat_food", "cat_health", "cat_shopping", "cat_travel"]
    s = storage.job_run_summary(spark, folder).first()
    assert s["rows_written"] == n and s["partitions"] >= 1 and s["output_path"]
    single = storage.features_job_exact(spark, folder)
    assert single.count() == n and len(single.inputFiles()) == 1
    both = {r["job"]: r for r in storage.features_job_both(spark, folder).collect()}
    assert both["single_file"]["partitions"] == 1 and both["distributed"]["rows_written"] == n


def test_balanced_split(spark, folder):
    n = duck(folder).sql("SELECT count(*) FROM txns").fetchall()[0][0]
    rows = sorted(synthetic.synth_balanced_split(spark, folder).collect(), key=lambda r: r["first_row"])
    assert len(rows) == 10 and sum(r["row_count"] for r in rows) == n
    assert {r["row_count"] for r in rows} <= {n // 10, -(-n // 10)}
    start = 0
    for r in rows:
        assert r["first_row"] == start
        start += r["row_count"]


def test_synthetic_draws(spark, sf_medium):
    n = duck(sf_medium).sql("SELECT count(*) FROM txns").fetchall()[0][0]
    u = synthetic.synth_uniform_int(spark, sf_medium).toPandas()
    assert len(u) == n and u["value"].between(1, 999_999).all()
    assert abs(u["value"].mean() - 500_000) < 4 * (1_000_000 / math.sqrt(12)) / math.sqrt(n)
    e = synthetic.synth_exponential(spark, sf_medium).toPandas()["value"]
    assert (e >= 0).all() and abs(e.mean() - 50) < 4 * 50 / math.sqrt(n)
    assert (e.round(2) == e).all()
    c = synthetic.synth_choice(spark, sf_medium).toPandas()["value"].value_counts()
    assert sorted(c.index) == ["entertainment", "food", "health", "shopping", "travel"]
    se = math.sqrt(n * 0.2 * 0.8)
    assert (abs(c - n / 5) < 4 * se).all()
    w = synthetic.synth_weighted_choice(spark, sf_medium).toPandas()["value"]
    assert set(w.unique()) <= {0, 1} and abs(w.mean() - 0.15) < 4 * math.sqrt(0.15 * 0.85 / n)


@pytest.mark.parametrize("query", [features.feature_table_discovered, storage.features_job_exact], ids=["table", "job"])
def test_discovered_table_against_sql_and_brute_force(spark, folder, query):
    from tests.helpers import frames_differ

    out = query(spark, folder).toPandas()
    want = duck(folder).sql(features.DISCOVERED_TABLE_NUMERIC_SQL).df()
    assert frames_differ(out.drop(columns=["category_flags"]), want) is None
    cats = duck(folder).sql("SELECT transaction_id, ingest_ts, amount, category FROM txns").df()
    vocab = sorted(c for c in cats["category"].dropna().unique())
    expected = sorted(
        tuple(int(c == v) if c is not None else 0 for v in vocab) for c in cats["category"].where(cats["category"].notna(), None)
    )
    got = sorted(tuple(m[v] for v in vocab) for m in out["category_flags"])
    assert got == expected


def test_zscore_laws(spark, folder):
    z = features.feature_zscore(spark, folder).agg(F.avg("amount_zscore"), F.stddev_samp("amount_zscore")).first()
    assert abs(z[0]) < 1e-9 and abs(z[1] - 1) < 1e-9
    std = features.standardize_columns(spark, folder)
    cols = [c for c in std.columns if c.endswith("_zscore")]
    r = std.agg(*[F.avg(c) for c in cols], *[F.stddev_samp(c) for c in cols]).first()
    for i in range(len(cols)):
        assert abs(r[i]) < 1e-9 and abs(r[len(cols) + i] - 1) < 1e-9
