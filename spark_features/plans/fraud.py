"""A fraud classifier on the transaction features, trained on earlier transactions and applied to later ones."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_features.functions.columns import above, log1p_feature, safe_ratio, valid_double
from spark_features.operators.running import running_totals
from spark_features.operators.stats import exact_quantiles, moment_columns, read_grouped_moments
from spark_features.plans.features import DEFAULT_CATEGORIES

# The first model that a row teaches.
_FIRST = "__first"

# The place among the inputs of the one that depends on the threshold.
_FLAG = 4


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier, a few dozen numbers, and how many rows and frauds taught it.

    ``constant`` is the score of every row where the training labels were all alike; NULL without training rows.
    """

    rows: int
    frauds: int
    threshold: float | None = None
    means: tuple[float | None, ...] = ()
    deviations: tuple[float | None, ...] = ()
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    constant: float | None = None


def model_inputs(threshold: float | None, categories: Sequence[str] = DEFAULT_CATEGORIES) -> list[Column]:
    """The classifier's inputs as doubles; NULL where a value is missing, undefined or infinite."""
    raw = [
        valid_double("amount"),
        log1p_feature("amount"),
        safe_ratio("amount", "tenure_days"),
        safe_ratio("num_past_txns", "tenure_days"),
        above("amount", threshold),
        F.col("is_international"),
        *[(F.col("category") == c).cast("int") for c in categories],
    ]
    return [F.when(F.abs(x.cast("double")) < float("inf"), x.cast("double")) for x in raw]


def _standardised(threshold: float | None, means: Sequence[float | None], deviations: Sequence[float | None]) -> list[Column]:
    """Inputs less their training mean over their training deviation; 0 where missing or constant."""
    return [
        F.coalesce((x - F.lit(m)) / F.lit(s), F.lit(0.0)) if s else F.lit(0.0)
        for x, m, s in zip(model_inputs(threshold), means, deviations, strict=True)
    ]


def train(rows: DataFrame, label: str = "label", *, penalty: float = 0.0005, quantile: float = 0.95) -> FraudModel:
    """Fit a logistic regression that minimises mean log loss plus ``penalty`` times the squared weights.

    Rows whose label is neither 0 nor 1 are left out. Thresholds, means and deviations come from these rows alone.
    """
    return train_growing(rows, F.lit(0), 1, label, penalty=penalty, quantile=quantile)[0]


def train_growing(rows: DataFrame, first: Column, n_models: int, label: str = "label", *, penalty: float = 0.0005, quantile: float = 0.95) -> list[FraudModel]:
    """``train`` for several models at once, each taught by the rows of the one before and some more.

    A row teaches model number ``first`` and all later ones. Every step is one scan for all models
    together, however many there are, and only sums reach the driver.
    """
    known = rows.where(F.col(label).isin(0, 1)).withColumn(_FIRST, first).where(F.col(_FIRST) < n_models)
    labels = known.groupBy(_FIRST, F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = [[sum(r["n"] for r in labels if r[_FIRST] <= i and r["y"] == y) for y in (0, 1)] for i in range(n_models)]
    models = [FraudModel(fair + bad, bad, constant=float(bad > 0) if fair + bad else None) for fair, bad in sizes]
    mixed = [i for i, (fair, bad) in enumerate(sizes) if fair and bad]
    if not mixed:
        return models

    tops = exact_quantiles(known, {str(i): F.when(F.col(_FIRST) <= i, F.col("amount")) for i in mixed}, quantile)
    columns = {f"x{j}": x for j, x in enumerate(model_inputs(None)) if j != _FLAG}
    flags = {f"flag{i}": above("amount", tops[str(i)][1]) for i in mixed}
    parts = known.groupBy(_FIRST).agg(*[m for name, x in (columns | flags).items() for m in moment_columns(name, x)]).collect()
    for i in mixed:
        names = [f"flag{i}" if j == _FLAG else f"x{j}" for j in range(len(columns) + 1)]
        spread = [read_grouped_moments([r for r in parts if r[_FIRST] <= i], name) for name in names]
        models[i] = replace(models[i], threshold=tops[str(i)][1], means=tuple(m.mean for m in spread), deviations=tuple(m.sd for m in spread), constant=None)

    inputs = known.select(_FIRST, F.col(label).cast("double").alias("y"), valid_double("amount").alias("amount"), *[x.alias(name) for name, x in columns.items()])
    for i, w in _minimise(inputs, {i: models[i] for i in mixed}, penalty).items():
        models[i] = replace(models[i], weights=tuple(w[:-1].tolist()), intercept=float(w[-1]))
    return models


def _minimise(inputs: DataFrame, models: Mapping[int, FraudModel], penalty: float, *, tolerance: float = 1e-12, passes: int = 100) -> dict[int, np.ndarray]:
    """Each model's best weights, the intercept last, by Newton's method: a handful of scans, each for all models."""
    trial = {i: np.r_[np.zeros(len(m.means)), math.log(m.frauds / (m.rows - m.frauds))] for i, m in models.items()}
    best: dict[int, tuple[float, np.ndarray]] = {}
    done: dict[int, np.ndarray] = {}
    for _ in range(passes):
        for i, (loss, slope, curve) in _loss_terms(inputs, models, trial).items():
            w, ridge = trial[i], np.r_[np.full(len(trial[i]) - 1, 2 * penalty), 0.0]
            loss = loss / models[i].rows + ridge @ (w * w) / 2
            if i in best and not loss <= best[i][0] * (1 + tolerance):
                trial[i] = (best[i][1] + w) / 2  # the step went too far
                continue
            best[i] = loss, w
            slope = slope / models[i].rows + ridge * w
            step = np.linalg.lstsq(curve / models[i].rows + np.diag(ridge), -slope, rcond=None)[0]
            trial[i] = w + step
            if -slope @ step <= tolerance:
                done[i] = trial.pop(i)
        if not trial:
            return done
    return done | {i: best[i][1] for i in trial}


def _loss_terms(inputs: DataFrame, models: Mapping[int, FraudModel], weights: Mapping[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Log loss at ``weights`` with its first and second derivatives, summed over the rows that teach each model."""
    fits = {
        i: (models[i].threshold, np.array([m or 0.0 for m in models[i].means] + [0.0]), np.array([1 / s if s else 0.0 for s in models[i].deviations] + [1.0]), w)
        for i, w in weights.items()
    }
    flag, size = _FLAG, len(next(iter(weights.values())))

    def sums(batches):
        total = {i: np.zeros(1 + size + size * size) for i in fits}
        for batch in batches:
            first, y, amount, *rest = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            order = np.argsort(first, kind="stable")  # what teaches a model then comes first
            first, y, amount = first[order], y[order], amount[order]
            raw = np.column_stack([*rest[:flag], np.zeros(len(y)), *rest[flag:], np.ones(len(y))])[order]
            missing = np.isnan(raw)
            missing[:, flag] = np.isnan(amount)
            for i, (threshold, means, scales, w) in fits.items():
                n = np.searchsorted(first, i, side="right")
                x = raw[:n] - means
                if threshold is not None:
                    x[:, flag] += amount[:n] > threshold
                x *= scales
                x[missing[:n]] = 0.0
                z = x @ w
                e = np.exp(-np.abs(z))
                p = np.where(z >= 0, 1.0, e) / (1 + e)
                total[i][0] += (np.log1p(e) + np.maximum(z, 0) - y[:n] * z).sum()
                total[i][1 : 1 + size] += (p - y[:n]) @ x
                total[i][1 + size :] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_pydict({"model": pa.array(list(total), pa.int32()), "sums": pa.array([t.tolist() for t in total.values()], pa.list_(pa.float64()))})

    parts = inputs.mapInArrow(sums, "model int, sums array<double>").select("model", F.posexplode("sums").alias("at", "part"))
    found = {i: np.zeros(1 + size + size * size) for i in fits}
    for r in parts.groupBy("model", "at").agg(F.sum("part").alias("total")).collect():
        found[r["model"]][r["at"]] = r["total"]
    return {i: (t[0], t[1 : 1 + size], t[1 + size :].reshape(size, size)) for i, t in found.items()}


def fraud_score(model: FraudModel) -> Column:
    """The probability of fraud as a column expression: no join, no Python, and usable on a stream."""
    if not model.weights:
        return F.lit(model.constant).cast("double")
    z = F.lit(model.intercept)
    for w, x in zip(model.weights, _standardised(model.threshold, model.means, model.deviations), strict=True):
        z = z + F.lit(w) * x
    return 1 / (1 + F.exp(-z))


def backtest(rows: DataFrame, starts: Sequence[dt.datetime], span: dt.timedelta, *, time: str = "txn_ts", label: str = "label", margin: float = 1e-6) -> DataFrame:
    """How well classifiers trained only on earlier rows recognise the fraud of each time span that follows.

    One row per start, for the rows from then until ``span`` later: start, training_rows, scored_rows, frauds, auc
    (NULL without both labels), log_loss, and baseline_log_loss, that of giving every row the training rows' share of
    fraud. Probabilities count as at least ``margin`` away from 0 and 1. Without training or scored rows the last
    three are NULL. Spans must not overlap.

    The models are fitted together, and all spans are then scored and judged in one pass.
    """
    known = rows.where(F.col(label).isin(0, 1))
    at = F.unix_micros(time)
    begins = [int(s.replace(tzinfo=s.tzinfo or dt.timezone.utc).timestamp()) * 1_000_000 for s in starts]
    order = sorted(begins)
    fitted = train_growing(rows, sum(((at >= b).cast("int") for b in order), F.lit(0)), len(order), label)
    models = [fitted[order.index(b)] for b in begins]

    length = span // dt.timedelta(microseconds=1)
    within = [(at >= b) & (at < b + length) for b in begins]
    scored = known.select(
        F.coalesce(*[F.when(w, F.lit(str(i))) for i, w in enumerate(within)]).alias("feature"),
        F.coalesce(*[F.when(w, F.coalesce(fraud_score(m), F.lit(0.0))) for w, m in zip(within, models, strict=True)]).alias("value"),
        F.col(label).cast("long").alias("fraud"),
    ).where("feature IS NOT NULL")
    counts = scored.groupBy("feature", "value").agg(F.sum("fraud").alias("frauds"), F.sum(1 - F.col("fraud")).alias("others"))
    placed = running_totals(counts, ["feature"], "value", {"upto": "others"}, inclusive=True)

    def loss(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(margin)), F.lit(1 - margin))
        return -(F.col("frauds") * F.ln(p) + F.col("others") * F.ln(1 - p))

    sums = placed.groupBy("feature").agg(
        F.sum("frauds").alias("frauds"), F.sum("others").alias("others"),
        F.sum(F.col("frauds") * (F.col("upto") - F.col("others") / 2)).alias("won"), F.sum(loss(F.col("value"))).alias("loss"),
    )
    weeks = rows.sparkSession.createDataFrame(
        [(str(i), s, m.rows, m.frauds / m.rows if m.rows else None) for i, (s, m) in enumerate(zip(starts, models, strict=True))],
        "feature string, start timestamp, training_rows long, base_rate double",
    )
    n = F.col("frauds") + F.col("others")
    trained = F.col("training_rows") > 0
    return weeks.join(sums, "feature", "left").select(
        "start", "training_rows", *[F.coalesce(c, F.lit(0)).alias(name) for c, name in ((n, "scored_rows"), (F.col("frauds"), "frauds"))],
        F.when(trained, F.try_divide("won", F.col("frauds").cast("double") * F.col("others"))).alias("auc"),
        F.when(trained, F.col("loss") / n).alias("log_loss"),
        F.when(trained, loss(F.col("base_rate")) / n).alias("baseline_log_loss"),
    )
