"""Token counts and token ids of whole texts, by the ``tokenizers`` library.

Most of a text's words occur elsewhere too. ``PieceEncoder`` therefore cuts texts at single spaces between words,
where neither byte-level nor word BPE ever joins tokens, and keeps what the tokenizer gave for each piece.
``WordEncoder`` does the same for tokenizers that ignore case and white space and never join letters with punctuation.
Their words are cut finer, so that fewer are new, and looked up with Arrow and NumPy for many texts at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_features.llm.tables import stored
from spark_features.sources.workdir import fresh_folder

#: Pieces that a worker process remembers: about 400 MB.
MAX_PIECES = 2_000_000
_WIDE_SPACE = re.compile(r"\s | \s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

#: What a tokenizer file must say for ``WordEncoder``: texts are composed, lower-cased and cut into words by this pattern.
_WORD_NORMALIZERS = [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True,
}
# Latin letters after lower-casing A-Z, but for U+0130, which becomes a letter and a mark in lower case.
_LETTER = r"[a-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}]"
# ASCII digits and punctuation end the letters before them. All but the apostrophe (as in 'll) end before letters.
_LETTER_THEN_SIGN = rf"({_LETTER})([!-@\[-`{{-~])"
_SIGN_THEN_LETTER = rf"([!-&(-@\[-`{{-~])({_LETTER})"
_PLAIN_WORD = re.compile("[a-z]+")


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class PieceEncoder:
    """Ids (little-endian unsigned 32-bit) or counts of texts, remembering the pieces it has seen."""

    def __init__(self, path: str, counts: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.counts = Tokenizer.from_file(path), counts
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int | bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The text's pieces. Only the first, which has no space before it in the text, begins with a space here."""
        parts = _BETWEEN_WORDS.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def encode(self, texts: list[str]) -> list[int] | list[bytes]:
        """What the tokenizer gives for each whole text, without special tokens added."""
        cut = [self.pieces(t) for t in texts]
        if len(self.known) > MAX_PIECES:  # common pieces were met first, so the older half stays
            self.known = dict(islice(self.known.items(), MAX_PIECES // 2))
        new = list(set().union(*cut).difference(self.known)) if cut else []
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            as_written = [p[1:] if p.startswith(" ") else " " + p for p in part]
            encoded = self.tokenizer.encode_batch_fast(as_written, add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded) if self.counts else (_packed(e.ids) for e in encoded), strict=True))
        get = self.known.__getitem__
        return [sum(map(get, c)) for c in cut] if self.counts else [b"".join(map(get, c)) for c in cut]


class WordEncoder:
    """Ids (little-endian unsigned 32-bit) of texts, for tokenizers that ``fits`` accepts, remembering the words it has seen."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.special = "(?i)" + "|".join(re.escape(t["content"]) for t in rules["added_tokens"]) if rules["added_tokens"] else None
        self.tokenizer = Tokenizer.from_file(path)
        # Words of a-z only are their own normal form and are never cut, so these steps can be left out for them.
        rules |= {"normalizer": None, "pre_tokenizer": rules["pre_tokenizer"]["pretokenizers"][1], "added_tokens": []}
        self.plain = Tokenizer.from_str(json.dumps(rules))
        for each in (self.tokenizer, self.plain):
            each.no_truncation()
            each.no_padding()
        self.known: dict[str, int] = {}
        # All words' ids in one array. Those of the word at place i stand from ends[i] to ends[i + 1].
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    @staticmethod
    def fits(path: str) -> bool:
        """Whether the tokenizer's file has the rules under which texts may be cut into such words."""
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        normalizer, splits = rules["normalizer"] or {}, (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            normalizer.get("normalizers") == _WORD_NORMALIZERS and len(splits) == 2 and splits[0] == _WORD_SPLIT
            and splits[1]["type"] == "ByteLevel" and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]
            and rules["model"]["type"] == "BPE" and not rules["model"]["dropout"]
        )

    def _places(self, words: list[str]) -> np.ndarray:
        """Each word's place in ``ends``; new words are encoded first."""
        if len(self.known) > MAX_PIECES:  # common words were met first, so the older half stays
            self.known = dict(islice(self.known.items(), MAX_PIECES // 2))
            self.ends = self.ends[: MAX_PIECES // 2 + 1].copy()
            self.ids = self.ids[: self.ends[-1]].copy()
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if _PLAIN_WORD.fullmatch(w)]
        other = [w for w in new if not _PLAIN_WORD.fullmatch(w)]
        ids, lengths = [], []
        for tokenizer, group in ((self.plain, plain), (self.tokenizer, other)):
            for i in range(0, len(group), 20_000):
                encoded = [e.ids for e in tokenizer.encode_batch_fast(group[i : i + 20_000], add_special_tokens=False)]
                ids.append(_packed(list(chain.from_iterable(encoded))))
                lengths += map(len, encoded)
        if new:
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.known.update(zip(plain + other, range(len(self.known), len(self.ends) - 1), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """What the tokenizer gives for each whole text, without special tokens added."""
        column = pa.array(texts, pa.large_string())
        cut = pc.ascii_lower(column)
        for between in (_LETTER_THEN_SIGN, _SIGN_THEN_LETTER):
            cut = pc.replace_substring_regex(cut, between, r"\1 \2")
        cut = pc.ascii_split_whitespace(cut)
        words = cut.values.dictionary_encode()
        place = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        begin = self.ends[place]
        length = self.ends[place + 1] - begin
        end = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - end[:-1], length) + np.arange(end[-1])].tobytes()
        ends = (4 * end[cut.offsets.to_numpy()]).tolist()
        out = [ids[a:b] for a, b in zip(ends, ends[1:])]
        if self.special:  # a special string is one token, whatever it consists of
            for i in np.flatnonzero(pc.match_substring_regex(column, self.special).to_numpy(zero_copy_only=False)).tolist():
                out[i] = _packed(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return out


@lru_cache(maxsize=1)
def encoder(path: str, counts: bool) -> PieceEncoder | WordEncoder:
    """The worker process's encoder, kept between tasks."""
    return WordEncoder(path) if not counts and WordEncoder.fits(path) else PieceEncoder(path, counts)


def text_blocks(column: pa.Array, max_chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """A batch's texts (NULL as empty) in runs of about ``max_chars``, with the first one's index."""
    begin, held, total = 0, [], 0
    for i, text in enumerate(column.to_pylist()):
        held.append(text or "")
        total += len(held[-1])
        if total >= max_chars:
            yield begin, held
            begin, held, total = i + 1, [], 0
    if held:
        yield begin, held


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_blocks(batch.column(1)):
                counts = encoder(path, True).encode(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer_path: str, *, cache_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text, encoding only contents that the cache doesn't hold yet.

    The cache is a Parquet folder of (tokenizer, content, n_tokens), where ``tokenizer`` and ``content`` are SHA-256
    digests of the tokenizer's file and of the text (NULL as the empty text). Contents missing from it are encoded once
    each and appended, so later runs over grown or changed documents encode only what is new. Without ``cache_path`` a
    fresh cache is used. A lost cache costs time, never results; two runs that append the same content agree on it.

    Returns ``id_column``, n_bytes (UTF-8) and n_tokens, one row for each row of ``docs``. ``tokenizer_path`` must be
    readable on every machine of the cluster.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    cache_path = cache_path or fresh_folder(spark, "token-counts")
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))
    # Copies collapse within each task before the shuffle, so a text that fills a third of the table stays light.
    missing = keyed.groupBy("content").agg(F.first("text").alias("text"))
    known = _cached(docs, cache_path, version)
    if known is not None:
        missing = missing.join(known, "content", "left_anti")
    counted = missing.mapInArrow(_count(tokenizer_path), "content binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_path)
    known = _cached(docs, cache_path, version).dropDuplicates(["content"])
    return (
        stored(keyed.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "contents").join(known, "content")
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
    )


def _cached(docs: DataFrame, path: str, version: str) -> DataFrame | None:
    """Stored counts of one tokenizer version; None before the first run."""
    try:
        cache = docs.sparkSession.read.schema("tokenizer string, content binary, n_tokens long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return cache.where(F.col("tokenizer") == version).select("content", "n_tokens")
