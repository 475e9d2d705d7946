"""Prepare a training corpus: drop poor texts, near copies and benchmark leaks, mask secrets, pack what is left.

Each stage takes the documents that the stage before it kept, as (spark, docs, folder), and returns the documents it
keeps with the same columns; the last returns packed sequences. The folder holds the tables ``documents``, ``labels``
and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.llm.contamination import find_benchmark_items
from spark_features.llm.near_duplicates import near_duplicates
from spark_features.llm.packing import pack
from spark_features.llm.quality import quality_scores
from spark_features.llm.queries import QUALITY_THRESHOLD, tokenizer
from spark_features.llm.secrets import redact
from spark_features.llm.tables import all_columns, read, stored, unused


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose quality score reaches the threshold; all labels of the folder teach the model.

    The model reads the labelled texts from the folder, so it doesn't depend on what ``docs`` holds. NULL, empty and
    nearly empty texts are dropped.
    """
    score = unused(docs, "score")
    scored = quality_scores(docs, read(spark, folder, "labels"), taught_by=read(spark, folder, "documents"), carry=docs.columns, score=score)
    return scored.where(F.col(score) >= QUALITY_THRESHOLD).select(*all_columns(docs))


def _keyed(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, and the key's name.

    doc_id can repeat or be NULL. The rows are written once, so the keys stay.
    """
    key = unused(docs, "row_key")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), label), key


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies (five-word shingles, 80% alike): the one with the smallest doc_id.

    NULL, empty and blank texts have no shingles, are nobody's copy and stay.
    """
    rows, key = _keyed(docs, "near-copies-rows")
    groups = near_duplicates(rows, id_column=key).select(F.col(key).alias("key"), "component_id")
    named = rows.select(F.col(key).alias("key"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = groups.join(named, "key").groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias(key))
    return rows.join(kept, key, "left_semi").select(*all_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every row that holds a benchmark item, small edits included; NULL and empty texts hold none and stay."""
    rows, key = _keyed(docs, "benchmark-leaks-rows")
    leaks = find_benchmark_items(rows, read(spark, folder, "benchmark"), id_column=key).select(key).distinct()
    return rows.join(leaks, key, "left_anti").select(*all_columns(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask and keep every document, with n_chars counted anew."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 2048 tokens; a NULL or empty text is an end mark alone."""
    return pack(docs, tokenizer("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written and read again by the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
