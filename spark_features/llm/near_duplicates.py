"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, grouping.

A document's set holds its distinct word shingles (see ``shingles``). Two documents are linked when their sets'
Jaccard similarity reaches the threshold; linked documents form groups.

How the work is spread:

* One pass over the texts gives each document a digest of its set, a signature and its band hashes. Documents
  with equal sets collapse into one class by partial aggregation, so thousands of copies cost one class.
* Documents meet when a band of their signatures is equal. Instead of all pairs of such a bucket, each member is
  compared with two hubs of the bucket, and buckets whose members are then in one group drop out. A last round
  takes what is left outside the largest groups and compares it with its neighbours in blocks, which return links
  only. So every pair that shares a bucket is compared or already known to be connected, and no group is expanded
  into a table of its pairs.
* Full sets are built only for documents that share a bucket, and every link is confirmed on them.

With 32 bands of 4 slots, a pair at similarity 0.8 shares no bucket with a probability of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_features.llm.components import components
from spark_features.llm.shingles import blocks, mix, shingle_sets
from spark_features.llm.tables import stored

BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
_BLOCK_BYTES = 1 << 19
_LEVEL = np.uint64(48)
#: Equal signature slots, in 128, below which a pair is not checked in full: six standard deviations under the
#: number expected at similarity 0.8.
MIN_EQUAL_SLOTS = 75
#: Shingles of the full sets that one block of the last round holds, about.
BLOCK_SHINGLES = 500_000


def super_minhash(hashes: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of many sets at once, one row of ``slots`` values for each.

    Every element visits the slots in its own random order (a Fisher-Yates shuffle drawn from its hash) and offers
    the value rank + draw to each; a slot keeps the smallest offer. The ranks of one element differ between slots,
    which lowers the variance against independent hashes. A set stops as soon as all its slots hold values below
    the next rank, since later offers can't win: after one or two ranks for long documents.
    """
    n = len(offsets) - 1
    out = np.full((n, slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    order = None
    for rank in range(slots):
        if not len(hashes):
            break
        draw = mix(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + (((draw & np.uint64(0xFFFF)) * np.uint64(slots - rank)) >> np.uint64(16)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(hashes))
            slot = order[at, pick]
            order[at, pick] = order[at, rank]
            order[at, rank] = slot
        np.minimum.at(flat, owner * slots + slot, (np.uint64(rank) << _LEVEL) | (draw >> np.uint64(16)))
        going = (out.max(axis=1) >= np.uint64(rank + 1) << _LEVEL)[owner]
        hashes, owner = hashes[going], owner[going]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(hashes), 1))
            first = pick[going]
            order[np.arange(len(first)), first] = 0
            order[:, 0] = first
        else:
            order = order[going]
    return out


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out.view(np.int64)


def _texts(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for begin, texts in blocks(_texts(batch.column(1)), _BLOCK_BYTES):
                hashes, offsets = shingle_sets(texts, size)
                count = np.diff(offsets)
                ends = np.zeros((2, len(hashes) + 1), dtype=np.uint64)
                np.cumsum(hashes, out=ends[0, 1:])
                np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=ends[1, 1:])
                digest = (ends[:, offsets[1:]] - ends[:, offsets[:-1]]).view(np.int64)
                signatures = super_minhash(hashes, offsets)
                bands = _band_hashes(signatures)
                full = np.repeat(count > 0, BANDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(begin, len(texts)), pa.array(count), pa.array(digest[0]), pa.array(digest[1]),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum((count > 0) * BANDS)]).astype(np.int32), pa.array(bands.reshape(-1)[full])),
                        pa.array([row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()),
                    ],
                    names=["id", "n_shingles", "digest_a", "digest_b", "buckets", "signature"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in blocks(_texts(batch.column(1)), _BLOCK_BYTES):
                hashes, offsets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(hashes.view(np.int64)))],
                    names=["id", "shingles"],
                )

    return run


def _similar_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree in at least ``MIN_EQUAL_SLOTS`` slots."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(-1, SLOTS) for k in (2, 3))
        near = (a == b).sum(axis=1) >= MIN_EQUAL_SLOTS
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(near)) for k in (0, 1)], names=["a", "b"])


def _linked(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity, after a look at their signatures."""
    signatures = classes.select("id", "signature")
    pairs = (
        pairs.join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
        .select("a", "b", "signature_a", "signature_b").mapInArrow(_similar_signatures, "a long, b long")
    )
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - both
    return (
        stored(pairs, "candidates").join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
        .where(both * 100 >= either * percent).select("a", "b")
    )


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each bucket's members with its two hubs: the smallest id, and the smallest hash of an id."""
    hubs = members.groupBy("bucket").agg(F.min("id").alias("first"), F.min_by("id", F.xxhash64("id")).alias("second"))
    pairs = members.join(hubs, "bucket").select("id", F.explode(F.array_distinct(F.array("first", "second"))).alias("hub")).where("id <> hub")
    return pairs.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()


def _links_in_block(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        """Links between a block's outer documents and its members of other groups, by exact counts of shared shingles."""
        ids, components, outer = (rows[c].to_numpy() for c in ("id", "component", "outer"))
        sets = rows["shingles"].combine_chunks()
        sizes, (known, codes) = np.diff(sets.offsets.to_numpy()), np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(sizes)
        starts, held = ends - sizes, np.zeros(len(known), dtype=bool)
        pairs = []
        for i in np.flatnonzero(outer):
            own = codes[starts[i] : ends[i]]
            held[own] = True
            both = np.add.reduceat(held[codes], starts, dtype=np.int64)
            held[own] = False
            near = (both * 100 >= (sizes + sizes[i] - both) * percent) & (components != components[i])
            pairs.extend((ids[i], ids[j]) for j in np.flatnonzero(near))
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _outer_links(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links that remain between groups which share a bucket.

    Buckets with several groups join up to neighbourhoods. Whatever lies outside a neighbourhood's commonest group is
    compared with the whole neighbourhood, in blocks of bounded size: only links leave a block, so a large group of
    texts that are alike, but not enough, never turns into a table of its pairs.
    """
    hubs = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = stored(members.join(hubs.select("bucket", "hub"), "bucket").select("id", "component", "hub").distinct(), "mixed")
    around = components(mixed.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    near = (
        mixed.select("id", "component").distinct().join(around.select("id", F.col("component").alias("around")), "id", "left")
        .withColumn("around", F.coalesce("around", "id")).join(classes.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    )
    near = stored(near, "near")
    counts = near.groupBy("around", "component").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"))
    areas = counts.groupBy("around").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.sum("n").alias("n"))
    areas = areas.withColumn("blocks", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int"))
    # Small neighbourhoods share blocks; a large one is cut, and each of its outer parts meets each of its parts.
    pools = F.lit(max(1, round((near.agg(F.sum("n")).first()[0] or 0) / BLOCK_SHINGLES)))
    placed = near.join(areas.select("around", "main", "blocks"), "around").withColumn("outer", F.col("component") != F.col("main"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pool = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("around"), pools)).otherwise(F.col("around"))
    row = lambda left, right, outer: placed.where(outer).select(
        pool.alias("pool"), (F.col("blocks") > 1).alias("cut"), F.col(left).alias("left"), F.col(right).alias("right"), "id", "component", "outer",
    )
    # In block (left, right) the outer documents of part left meet all documents of part right.
    met = row("part", "other", F.col("outer")).unionByName(row("other", "part", F.lit(True)).withColumn("outer", F.lit(False)))
    met = met.groupBy("pool", "cut", "left", "right", "id", "component").agg(F.max("outer").alias("outer"))
    return met.join(sets, "id").groupBy("pool", "cut", "left", "right").applyInArrow(_links_in_block(percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row for each row of ``docs``: ``id_column`` (as long), ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept`` (true for that smallest id). NULL, empty and blank texts
    have no shingles and stay alone. Rows with the same id count as one document with several texts. A row without
    an id takes no part: its ``component_id`` is NULL and ``kept`` true. Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketches(shingle_words), "id long, n_shingles long, digest_a long, digest_b long, buckets array<long>, signature binary"),
        "sketches",
    )
    digest = ["n_shingles", "digest_a", "digest_b"]
    # Each task keeps one row of a class, then the classes meet by digest.
    classes = stored(
        sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(*digest)
        .agg(F.min_by(F.struct("id", "buckets", "signature"), "id").alias("first")).select(*digest, "first.*"),
        "classes",
    )
    entries = classes.select("id", F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = stored(entries.join(crowded.select("bucket"), "bucket"), "buckets")
    meeting = shared.select("id").distinct()
    sets = stored(texts.join(meeting, "id", "left_semi").mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>").where(F.size("shingles") > 0), "sets")

    links = stored(_linked(_hub_pairs(shared), classes, sets, percent), "links")
    members = stored(shared.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id")), "members")
    labels = components(stored(links.unionByName(_outer_links(members, classes, sets, percent)), "links"))

    groups = (
        classes.select(*digest, "id").join(labels, "id", "left")
        .select(*digest, F.coalesce("component", "id").alias("component_id"))
    )
    return (
        sketches.select("id", *digest).join(groups, digest, "left")
        .select(
            F.col("id").alias(id_column), "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
