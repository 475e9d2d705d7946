"""Word shingles of whole texts as 64-bit hashes, computed on UTF-8 bytes in blocks of documents.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return;
A-Z counts as a-z. A text's shingles are its runs of ``size`` words; a text with fewer words is one shingle,
and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random value for each byte, so that words differ in all bits of their hash.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPAN = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SPAN), _powers(_INVERSE, _SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(exponents: np.ndarray, table: np.ndarray, base: int) -> np.ndarray:
    """Powers of ``base`` for exponents beyond the table too: high and low part are multiplied."""
    low = table[exponents & (_SPAN - 1)]
    high = exponents >> 16
    if not high.any():
        return low
    step = int(table[-1]) * base % 2**64
    return low * _powers(step, int(high.max()) + 1)[high]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a byte buffer."""
    word = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    at = np.arange(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * _power(at, _UP, _BASE), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power(starts, _DOWN, _INVERSE) + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and the offsets where each text's hashes begin."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.cumsum(lengths + 1) - lengths - 1
    starts, words = word_hashes(data)
    doc = np.searchsorted(begins, starts, side="right") - 1
    n_words = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(words)) - first[doc]
    room = n_words[doc] - place
    head = (room >= size) | (place == 0)
    heads = np.flatnonzero(head)
    hashes = np.zeros(len(heads), dtype=np.uint64)
    for k in range(size):
        inside = room[heads] > k
        part = np.where(inside, words[np.minimum(heads + k, len(words) - 1)], np.uint64(k + 1)) if len(words) else hashes
        hashes = mix(hashes * np.uint64(_BASE) + part)
    owner = doc[heads]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def blocks(texts: list[bytes | None], max_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``max_bytes`` each (a longer text is its own run), with the first one's index."""
    begin, held, total = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and total + len(text) > max_bytes:
            yield begin, held
            begin, held, total = i, [], 0
        held.append(text)
        total += len(text)
    if held:
        yield begin, held
