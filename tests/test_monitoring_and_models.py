"""Screening, drift, separating power, spending totals and the fraud classifier, against plain computations."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_features.plans import fraud
from spark_features.plans.jobs import run
from spark_features.plans.screening import screen
from spark_features.queries import models
from spark_features.queries.tables import txns
from tests.helpers import frames_differ


def test_screened_rows_are_the_input_and_clean_ones_feed_a_feature_job(spark, odd, scratch):
    rows = txns(spark, odd)
    summary = screen(rows, f"{scratch}/clean", f"{scratch}/quarantine")
    clean, held = spark.read.parquet(summary.clean_path), spark.read.parquet(summary.quarantine_path)
    assert clean.columns == rows.columns and held.columns == [*rows.columns, "violations"]
    assert (clean.count(), held.count()) == (summary.clean_rows, summary.quarantined_rows)
    both = clean.unionAll(held.drop("violations")).toPandas()
    assert frames_differ(both, rows.toPandas()) is None
    assert run(spark, summary.clean_path, f"{scratch}/features").rows_written == summary.clean_rows


def exact_fit(x, y, penalty):
    """Newton's method on the same loss, to rounding."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, 2 * penalty), 0]
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge)
        w -= np.linalg.lstsq(hessian, x.T @ (p - y) / len(y) + ridge * w, rcond=None)[0]
    return w


def test_fraud_scores_lie_at_the_optimum(spark, odd):
    import pandas as pd

    rows = txns(spark, odd).toPandas()
    rows["score"] = np.nan
    old = (rows.txn_ts < pd.Timestamp(models.TRAINING_END.replace(tzinfo=None))) & rows.label.isin([0, 1])
    amount = rows.amount.to_numpy()
    top = np.quantile(amount[old][~np.isnan(amount[old])], 0.95)
    with np.errstate(all="ignore"):
        tenure = rows.tenure_days + 1
        inputs = [amount, np.where(amount > -1, np.log1p(amount), np.nan), amount / tenure, rows.num_past_txns / tenure, np.where(np.isnan(amount), np.nan, amount > top), rows.is_international]
        inputs += [np.where(rows.category.isna(), np.nan, rows.category == c) for c in ("entertainment", "food", "health", "shopping", "travel")]
        x = np.column_stack([np.asarray(c, dtype=float) for c in inputs])
    x[~np.isfinite(x)] = np.nan
    taught = x[old.to_numpy()]
    x = np.nan_to_num((x - np.nanmean(taught, axis=0)) / np.nanstd(taught, axis=0, ddof=1))
    w = exact_fit(x[old.to_numpy()], rows.label[old].to_numpy(float), 0.0005)
    new = (rows.txn_ts >= pd.Timestamp(models.TRAINING_END.replace(tzinfo=None))).to_numpy()
    want = np.sort(1 / (1 + np.exp(-(np.c_[x, np.ones(len(x))] @ w)[new])))
    got = np.sort(models.fraud_model_scores(spark, odd).toPandas().fraud_score)
    assert len(got) == new.sum() and np.allclose(got, want, rtol=1e-3)


def test_model_of_one_label_or_none(spark, odd):
    rows = txns(spark, odd)
    assert rows.select(fraud.fraud_score(fraud.train(rows.where("label = 0")))).distinct().collect() == [(0.0,)]
    assert rows.select(fraud.fraud_score(fraud.train(rows.where("false")))).distinct().collect() == [(None,)]


def test_backtest_uses_only_earlier_rows(spark, odd):
    rows = txns(spark, odd)
    start = models.BACKTEST_WEEKS[3]
    week = dt.timedelta(weeks=1)
    got = fraud.backtest(rows, [dt.datetime(2025, 1, 6), start], week).orderBy("start").collect()
    assert tuple(got[0])[1:] == (0, 0, 0, None, None, None)
    end = start + week
    later_changed = rows.withColumn("label", F.when(F.col("txn_ts") >= F.lit(end), 1).otherwise(F.col("label")))
    assert fraud.backtest(later_changed, [start], week).first() == got[1]
    model = fraud.train(rows.where(F.col("txn_ts") < F.lit(start)))
    scored = rows.where((F.col("txn_ts") >= F.lit(start)) & (F.col("txn_ts") < F.lit(end)) & F.col("label").isin(0, 1)).select("label", fraud.fraud_score(model).alias("p")).toPandas()
    fair, bad = scored.p[scored.label == 0].to_numpy(), scored.p[scored.label == 1].to_numpy()
    auc = ((bad[:, None] > fair).sum() + (bad[:, None] == fair).sum() / 2) / len(bad) / len(fair)
    loss = -np.log(np.where(scored.label == 1, scored.p, 1 - scored.p)).mean()
    assert (got[1]["scored_rows"], got[1]["frauds"]) == (len(scored), len(bad))
    assert math.isclose(got[1]["auc"], auc, rel_tol=1e-9) and math.isclose(got[1]["log_loss"], loss, rel_tol=1e-9)


def test_more_models_need_no_more_scans(spark, odd, monkeypatch):
    """Models that share their earlier rows are fitted together, to the same weights as one by one."""
    scans = []
    terms = fraud._loss_terms
    monkeypatch.setattr(fraud, "_loss_terms", lambda *a: scans.append(1) or terms(*a))
    rows, ends = txns(spark, odd), models.BACKTEST_WEEKS[2:8:3]
    together = fraud.train_growing(rows, sum(((F.col("txn_ts") >= F.lit(e)).cast("int") for e in ends), F.lit(0)), 2)
    assert len(scans) < 15
    for end, model in zip(ends, together, strict=True):
        alone = fraud.train(rows.where(F.col("txn_ts") < F.lit(end)))
        assert (model.rows, model.frauds, model.threshold) == (alone.rows, alone.frauds, alone.threshold)
        assert np.allclose([*model.weights, model.intercept], [*alone.weights, alone.intercept], rtol=1e-6, atol=1e-9)
