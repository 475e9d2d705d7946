"""Named queries over a data folder with ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes (spark, folder) and returns a DataFrame. Tokenizer files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.llm.contamination import find_benchmark_items
from spark_features.llm.exact_copies import create_index, exact_copies
from spark_features.llm.licenses import find_licenses
from spark_features.llm.near_duplicates import near_duplicates
from spark_features.llm.nearest import top_products
from spark_features.llm.packing import pack
from spark_features.llm.quality import quality_scores
from spark_features.llm.secrets import secret_report
from spark_features.llm.sharding import shard_documents
from spark_features.llm.tables import read
from spark_features.llm.tokens import token_counts
from spark_features.llm.toxicity import toxicity_scores
from spark_features.llm.whitening import fit_whitening, whiten
from spark_features.sources.workdir import fresh_folder

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3
TOKEN_LIMIT, SHARDS, NEIGHBOURS, QUERY_STEP, COMPONENTS = 512, 8, 5, 50, 4


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A quarter of the documents, by their ids, whose labels never teach a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _with_decision(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its line and its most similar template."""
    return find_licenses(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles are at least 80% alike, and name the one to keep."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=4, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a quarter of the labels is held out to measure the scores."""
    labels = read(spark, folder, "labels").where(~held_out())
    return _with_decision(toxicity_scores(read(spark, folder, "documents"), labels), TOXICITY_THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out to measure the scores."""
    labels = read(spark, folder, "labels").where(~held_out())
    return _with_decision(quality_scores(read(spark, folder, "documents"), labels), QUALITY_THRESHOLD)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and mark those over the limit."""
    counts = token_counts(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of eight shards, and say which would move to a ninth."""
    return shard_documents(read(spark, folder, "documents"), SHARDS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in every document by kind and position."""
    return secret_report(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, edits included."""
    return find_benchmark_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sound embeddings as (id, vector), with components rounded down to 1/256 and counted in that unit."""
    # Non-finite components go first, since floor() would turn them into finite ones.
    sound = read(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), "embedding")
    sound = sound.where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    return sound.select("id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, on components rounded down to 1/256."""
    vectors = _whole_vectors(spark, folder).withColumn("vector", F.col("vector").cast("array<double>"))
    return top_products(vectors, vectors.where(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the main axes of all vectors, scaled to unit variance."""
    vectors = _whole_vectors(spark, folder)
    model = fit_whitening(vectors, COMPONENTS)
    rows = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = [float(v / model.total_variance) for v in model.variances] if model else []
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one keeps its text when all are added to a new index of digests."""
    index = f"document_digests_{uuid.uuid4().hex}"
    create_index(spark, index, path=fresh_folder(spark, "digest-index"))
    return exact_copies(read(spark, folder, "documents"), index, "documents")
