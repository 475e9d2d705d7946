"""Bounded samples of labelled texts for fitting classifiers, and calibrated scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spark_features.llm.tables import all_columns


@dataclass(frozen=True)
class Sample:
    """Labelled texts and, for each, how many labelled rows it stands for."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int = 1 << 15) -> Sample:
    """At most ``per_class`` texts of label 0 and of label 1, chosen by a hash of their ids.

    Texts over ``max_bytes`` are left out of the sample, which bounds its size. Rows with NULL ids or labels
    teach nothing. The chosen ids are few, so they travel to the documents and no text is shuffled.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(f"`{label}`").cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = (
        texts.where(F.octet_length("text") <= max_bytes).join(F.broadcast(chosen), "id")
        .select("id", "label", F.col("text").cast("binary").alias("text")).toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    )
    total = dict(known.groupBy("label").count().collect())
    y = rows["label"].to_numpy().astype(np.int64)
    found = np.bincount(y, minlength=2)
    return Sample(rows["text"].to_pylist(), y, np.array([total.get(k, 0) / max(found[k], 1) for k in (0, 1)])[y])


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the last coefficient is the intercept, which isn't penalised."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = weights / weights.mean() if len(weights) else weights
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ beta)
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weights * (labels - p)) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score_texts(docs: DataFrame, model, carry: list[str], score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` for every text: ``model.scores`` takes a list of UTF-8 texts (NULL counts as empty)."""
    # Plain names on the way through Python, which doesn't take every name that a column can have.
    plain = [f"c{i}" for i in range(len(carry))]

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(carry)).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], pa.array(model.scores(texts), pa.float64())], names=[*plain, "score"])

    columns = dict(zip(docs.columns, all_columns(docs), strict=True))
    rows = docs.select(*(columns[c].alias(p) for c, p in zip(carry, plain, strict=True)), F.col("text").cast("string").alias("text"))
    schema = StructType([*(StructField(p, docs.schema[c].dataType) for c, p in zip(carry, plain, strict=True)), StructField("score", DoubleType())])
    return rows.mapInArrow(run, schema).toDF(*carry, score)
