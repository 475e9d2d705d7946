"""Benchmark items inside documents, found despite small edits.

An item of n characters may differ by k edits. Cut into k + 1 pieces, at least one piece of it stands unchanged in any
such copy (the pigeonhole principle). One automaton finds all pieces of all items in a text, and Myers' bit-parallel
algorithm measures the edit distance around the hits only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
#: Characters of items that one automaton holds; a larger benchmark takes more passes over the documents.
CHARACTERS_PER_PASS = 4_000_000
_NOT_WORD = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower case, with one space for every run of characters that are neither letters nor digits."""
    return _NOT_WORD.sub(" ", (text or "").lower()).strip()


def best_match(pattern: str, text: str, limit: int) -> tuple[int, int] | None:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' algorithm: bit i of ``up`` and ``down`` says whether the distance grows or falls between the pattern's
    first i and i + 1 characters. Python's integers hold patterns of any length. None if the distance exceeds ``limit``.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance, best = full, 0, len(pattern), None
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if distance <= limit and (best is None or distance < best[0]):
            best = distance, at
    return best


@dataclass
class ItemFinder:
    """Finds items (id, normalised text) in normalised texts."""

    items: list[tuple[int, str]]
    error_share: float = ERROR_SHARE

    def __post_init__(self):
        import ahocorasick

        places = defaultdict(list)
        for i, (_, item) in enumerate(self.items):
            parts = self.errors(item) + 1
            for p in range(parts):
                begin, end = len(item) * p // parts, len(item) * (p + 1) // parts
                places[item[begin:end]].append((i, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            self.automaton.add_word(piece, (len(piece), at))
        self.automaton.make_automaton()

    def errors(self, item: str) -> int:
        return int(len(item) * self.error_share)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Each item's closest copy in ``text``: item id, distance, start and end."""
        if not self.items or not text:
            return []
        near = defaultdict(list)
        for end, (length, at) in self.automaton.iter(text):
            for i, offset in at:
                near[i].append(end + 1 - length - offset)
        out = []
        for i, starts in near.items():
            key, item = self.items[i]
            limit, best, areas = self.errors(item), None, []
            for start in sorted(starts):  # hits close to each other share one area
                begin, end = max(0, start - limit), min(len(text), start + len(item) + limit)
                if areas and begin <= areas[-1][1]:
                    areas[-1][1] = max(areas[-1][1], end)
                else:
                    areas.append([begin, end])
            for begin, end in areas:
                found = best_match(item, text[begin:end], limit if best is None else best[0] - 1)
                if found:
                    best = found[0], begin + found[1]
                    if not found[0]:
                        break
            if best:
                distance, end = best
                back = best_match(item[::-1], text[max(0, end - len(item) - limit) : end][::-1], distance)
                out.append((key, distance, end - back[1], end))
        return out


def _search(items: list[tuple[int, str]], error_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, error_share)
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column(1).to_pylist()) for hit in finder.find(normalise(text))]
            if rows:
                where, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(where)), *(pa.array(c, pa.int64()) for c in columns)], names=["id", "item_id", "distance", "start", "end"])

    return run


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, *, error_share: float = ERROR_SHARE, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every document that holds a benchmark item with at most ``error_share`` of its characters edited.

    Returns a row for each document and item: ``id_column``, item_id, distance (edits), start and end of the closest copy
    in the document's normalised text. Whole texts are searched. Documents without a copy, and NULL or empty texts and
    items, give no row; repeated rows repeat their results. Items travel to the tasks in slices of bounded size.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARACTERS_PER_PASS))
    out = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        ready = sorted((((r["item_id"], normalise(r["text"])) for r in part.collect())), key=str)
        found = source.mapInArrow(_search([x for x in ready if x[1]], error_share), f"id {kind}, item_id long, distance long, start long, `end` long")
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("id", id_column)
