import random
import re

import numpy as np
import pytest

from spark_features.llm import near_duplicates as nd
from spark_features.llm.components import components
from spark_features.llm.shingles import shingle_sets


def word_sets(texts, size):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def brute_groups(ids, texts, size, percent):
    """Smallest reachable id of each document, by comparing all pairs."""
    sets, label = word_sets(texts, size), dict(zip(ids, ids, strict=True))
    links = [(a, b) for i, a in enumerate(ids) for j, b in enumerate(ids[:i]) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 5 if rng.random() < share else w for w in words)


@pytest.mark.parametrize(("block", "hubs"), [(nd.BLOCK_SHINGLES, True), (300, True), (300, False)])
def test_groups_equal_brute_force(spark, monkeypatch, block, hubs):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)  # a small block cuts the group into several
    if not hubs:  # then the last round has to find every link
        pairs = nd._hub_pairs
        monkeypatch.setattr(nd, "_hub_pairs", lambda members: pairs(members).where("false"))
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = [edited(rng, base, rng.choice([0, 0.01, 0.03, 0.05])) for _ in range(60)]
    texts += [" ".join(f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 40))) for _ in range(40)]
    texts += texts[:10] + ["", None]
    ids = rng.sample(range(1000), len(texts))
    got = nd.near_duplicates(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string"), shingle_words=4).collect()
    want, sets = brute_groups(ids, texts, 4, 80), word_sets(texts, 4)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == dict(zip(ids, map(len, sets), strict=True))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got) and len(got) == len(ids)


def test_odd_rows(odd_docs, no_docs):
    got = nd.near_duplicates(odd_docs).collect()
    assert len(got) == 10 and {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] == 2} == {2: 1}
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]
    assert all(r["n_shingles"] == 0 for r in got if r["doc_id"] in (3, 4, 5))
    assert nd.near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    pool, estimates = rng.integers(0, 2**63, 5000, dtype=np.uint64), []
    for _ in range(150):
        part = rng.permutation(pool)[:300]
        sets = np.concatenate([part[:240], part[60:]])
        a, b = nd.super_minhash(sets, np.array([0, 240, 480]))
        estimates.append((a == b).mean())
    assert abs(np.mean(estimates) - 180 / 300) < 0.015
    assert np.std(estimates) < (0.6 * 0.4 / nd.SLOTS) ** 0.5  # below the spread of independent hashes


def test_shingles_match_words():
    texts = ["a B c d e", "", "A b C d E", "x", "a b c d a b c d", "é\x0bü " * 3]
    hashes, offsets = shingle_sets([t.encode() for t in texts], 4)
    assert list(np.diff(offsets)) == [len(s) for s in word_sets(texts, 4)]
    assert list(hashes[offsets[0] : offsets[1]]) == list(hashes[offsets[2] : offsets[3]])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}
