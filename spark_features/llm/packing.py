"""Pack tokenized documents into training windows of equal capacity by Karmarkar-Karp differencing.

A document fills whole windows first and its rest is halved again and again, so that small pieces can even out what
the large ones leave. Pieces are dealt into blocks of a few hundred windows by a hash. Within a block,
multiway differencing starts with one partial partition per piece and keeps merging the two that are most uneven,
the fullest windows of one with the emptiest of the other. The windows end up nearly equal, so the padding is the
block's unavoidable remainder spread over all of them. If a window exceeds the capacity, the block gets one more.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_features.llm.tables import stored
from spark_features.llm.tokens import encoder, text_blocks

WINDOWS_PER_BLOCK = 256


def differencing(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Assign each length to one of ``windows`` windows with near-equal sums; returns the window of each length."""
    parent = np.arange(len(lengths))
    # A partial partition lists its loaded windows, emptiest first. A window is one number: its load in the upper bits
    # and the piece that names it in the lower ones, so that windows sort by load.
    bits = len(lengths).bit_length()
    names = (1 << bits) - 1
    heap = [(-x, i, [(x << bits) + i]) for i, x in enumerate(lengths.tolist())]
    heapq.heapify(heap)
    ticket = len(heap)
    while len(heap) > 1:
        _, _, part = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        if len(other) > len(part):
            part, other = other, part
        # The other's fullest windows meet the emptiest ones here, as far as there are not enough windows for both.
        for i in range(len(part) + len(other) - windows):
            window = other.pop()
            parent[window & names] = part[i] & names
            part[i] += window & ~names
        part += other
        part.sort()
        uneven = (part[-1] >> bits) - (part[0] >> bits if len(part) == windows else 0)
        heapq.heappush(heap, (-uneven, ticket, part))
        ticket += 1
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each length (all at most ``capacity``), in as few near-equal windows as differencing can fill."""
    windows = max(1, math.ceil(lengths.sum() / capacity))
    while True:
        at = differencing(lengths, windows)
        if not len(at) or np.bincount(at, lengths).max() <= capacity:
            return at
        windows += 1


def cuts(tokens: int, capacity: int, smallest: int) -> list[int]:
    """Where a document's pieces begin: whole windows, then half of what is left until ``smallest`` or less remain."""
    out, at = list(range(0, tokens - tokens % capacity, capacity)), tokens - tokens % capacity
    while at < tokens:
        out.append(at)
        rest = tokens - at
        at += rest if rest <= smallest else rest - rest // 2
    return out


def _pieces(path: str, end_id: int, capacity: int, smallest: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_blocks(batch.column(1), 1 << 23):  # fewer words are looked up twice than in small blocks
                rows: list[tuple[int, int, int, int, int]] = []
                for i, ids in enumerate(encoder(path, False).encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    starts = cuts(total, capacity, smallest)
                    for start, at in zip(starts, [*starts[1:], total], strict=True):
                        rows.append((begin + i, start, at - start, zlib.crc32(ids[4 * start : 4 * at]), total))
                where, start, length, crc, total = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(where)), *map(pa.array, (start, length, crc, total))],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return run


def _pack_block(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy()
        full = lengths == capacity
        window = np.empty(len(pieces), dtype=np.int64)
        window[full] = np.arange(full.sum())
        window[~full] = fill_windows(lengths[~full], capacity) + full.sum()
        pieces = pieces.drop(columns="block").assign(sequence_id=(int(key[0]) << 32) + window)
        pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces

    return run


def pack(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 2048, smallest_piece: int = 16, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize every whole text, append ``end_id`` and pack all tokens into windows of at most ``capacity``.

    A document fills whole windows as far as it can; its rest is halved into pieces down to ``smallest_piece`` tokens.
    Returns one row per piece: ``id_column``, start (the document's tokens before it), length, ids_crc32 (of the
    piece's ids as little-endian unsigned 32-bit numbers), doc_tokens (the document's length with ``end_id``),
    sequence_id and offset (the piece's place in its window; a window has no gaps). NULL and empty texts are
    documents of one token. Repeated rows and rows without an id are packed like all others.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = stored(texts.mapInArrow(_pieces(tokenizer_path, end_id, capacity, smallest_piece), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    n_blocks = max(1, round(total / capacity / WINDOWS_PER_BLOCK))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)))
    packed = dealt.groupBy("block").applyInPandas(_pack_block(capacity), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)
