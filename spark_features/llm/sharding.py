"""Shards by a weighted hash tree of regions, racks and shards.

A key walks down the tree. At each level every child draws -ln(u) / weight, where u is a hash of the key and the
child's path, and the smallest draw wins. A child therefore gets its share of the weight, and when a subtree's
weight grows, keys only move into that subtree, never between the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_features.llm.tables import stored


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or an inner node (with children). ``name`` decides the draws, so keep it for good."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple["Node", ...] = ()

    @property
    def total(self) -> float:
        return sum(c.total for c in self.children) if self.children else self.weight


def tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2, first_regions: int = 2) -> Node:
    """A tree of ``shards`` equal shards whose growth by one moves keys only into the new shard.

    The first shards fill regions of ``racks_per_region`` racks. Every later shard opens a region of its own, since a
    shard that joined a region would raise that region's weight and let its older shards win keys too.
    """
    per_region = racks_per_region * shards_per_rack
    regions = []
    for r in range(min(first_regions, shards // per_region)):
        racks = tuple(
            Node(f"rack{k}", children=tuple(Node(f"shard{s}", shard=r * per_region + k * shards_per_rack + s) for s in range(shards_per_rack)))
            for k in range(racks_per_region)
        )
        regions.append(Node(f"region{r}", children=racks))
    single = [Node(f"region{n}", children=(Node("rack0", children=(Node("shard0", shard=n),)),)) for n in range(len(regions) * per_region, shards)]
    return Node("root", children=(*regions, *single))


def place(key: Column, node: Node, path: str = "") -> Column:
    """The shard number of ``key``; NULL keys all draw alike and share one shard."""
    if not node.children:
        return F.lit(node.shard)
    path = f"{path}/{node.name}"
    if len(node.children) == 1:
        return place(key, node.children[0], path)

    def draw(child: Node) -> Column:
        # 53 bits of the hash, moved off 0 and 1
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{child.name}"), key), 11).cast("double") + 0.5) / float(1 << 53)
        return -F.log(u) / child.total

    best = F.least(*(F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(node.children)))["child"]
    chosen = F.when(best == 0, place(key, node.children[0], path))
    for i, child in enumerate(node.children[1:], 1):
        chosen = chosen.when(best == i, place(key, child, path))
    return chosen


def shard(df: DataFrame, key: Column, topology: Node, order: Column) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row: slots count from 0 within a shard, without gaps.

    Rows of a shard are numbered in parts that a hash of ``order`` makes, and each part starts where the earlier parts
    of its shard end, so no task ever holds a whole shard. Rows with equal ``order`` get slots of their own. The parts
    grow in number with ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(df.withColumn("shard", place(key, topology)).withColumn("_part", F.pmod(F.xxhash64(order, F.monotonically_increasing_id()), F.lit(parts)).cast("int")), "placed")
    # At most shards x parts rows, whatever the table's size.
    sizes = placed.groupBy("shard", "_part").count()
    before = sizes.selectExpr("shard", "_part", "sum(count) OVER (PARTITION BY shard ORDER BY _part) - count AS _before")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, _part ORDER BY _part) - 1 AS _row")
    return numbered.join(F.broadcast(before), ["shard", "_part"]).withColumn("slot", F.col("_row") + F.col("_before")).drop("_part", "_row", "_before")


def shard_documents(docs: DataFrame, shards: int, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in a shard by its id alone, and say where it would go with one more shard.

    Returns ``id_column``, size (UTF-8 bytes of the text plus 1; NULL texts have none), text_crc32, law ("key"), shard,
    slot and grown_shard, one row for each row of ``docs``. Rows with equal ids, or without one, share a shard. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).cast("binary")
    key = F.col("id").cast("string")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("law", F.lit("key")).withColumn("grown_shard", place(key, tree(shards + 1)))
    return shard(rows, key, tree(shards), F.col("id")).select(F.col("id").alias(id_column), "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
