"""Exact duplicates across deliveries, by a persistent index of text digests.

The index is a table bucketed and sorted by digest: one row for each different text ever kept, with the document that
keeps it. A new delivery is reduced to one row per digest, compared with the index by a sort-merge anti-join that
leaves the index where it lies, and what is new is appended. Only digests and ids are ever shuffled, never texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_features.llm.tables import stored


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; other letters count as they are, and NULL as the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() would change other letters too, but where all characters are single bytes it is the same and faster.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.unhex(F.sha2(lowered, 256))


def create_index(spark: SparkSession, index: str, *, id_type: str = "long", buckets: int | None = None, path: str | None = None) -> None:
    """Create an empty index as the catalog table ``index``, at ``path`` or in the warehouse.

    Choose ``buckets`` (the session's shuffle partitions if not given) so that a bucket of the full index fits a task:
    a row takes about 60 bytes. The table lasts as long as the session's catalog keeps it.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = f"LOCATION '{path}'" if path else ""
    spark.sql(
        f"CREATE TABLE {index} (digest BINARY, keep_id {id_type}, delivery STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {place}"
    )


def _buckets(spark: SparkSession, index: str) -> int:
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect()}
    return int(described["Num Buckets"])


def unknown(digests: DataFrame, index: str) -> DataFrame:
    """The rows of ``digests`` whose column ``digest`` the index doesn't hold."""
    return digests.join(digests.sparkSession.table(index).select("digest").hint("merge"), "digest", "left_anti")


def exact_copies(docs: DataFrame, index: str, delivery: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the documents whose text the index or the delivery itself already holds, and add the new texts to it.

    Returns one row for each row of ``docs``: ``id_column``, keep_id (the document that keeps the text), group_size
    (the delivery's rows with that text), kept and text_sha256. Of a text's rows within a delivery the one with the
    greatest id stays, and exactly one of them if ids repeat; NULL ids count as smallest. If an earlier delivery
    brought the text, none stays. NULL texts count as empty ones, and all empty texts are copies of each other.

    ``delivery`` names the rows' origin. Running the same delivery again, after a stop or by mistake, gives the same
    answer, since its own texts don't count as known before.
    """
    spark = docs.sparkSession
    digests = docs.select(F.col(f"`{id_column}`").alias("id"), text_digest(F.col(f"`{text_column}`")).alias("digest"))
    rows = stored(digests.withColumn("row", F.monotonically_increasing_id()), "digests")
    # Copies collapse within each task before the shuffle, so a text that fills a third of the table stays light.
    groups = stored(rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")), "digest-groups")

    buckets = _buckets(spark, index)
    (
        unknown(groups, index).select("digest", F.col("last.id").alias("keep_id"), F.lit(delivery).alias("delivery")).repartition(buckets, "digest")
        .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)
    )
    # Stored, so that the last stage holds nothing but its join and Spark can split a text that very many rows share.
    known = stored(groups.join(spark.table(index).hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", F.when(F.col("delivery") == delivery, F.col("last.row")).alias("kept_row"),
    ), "digest-keepers")
    return rows.join(known, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
