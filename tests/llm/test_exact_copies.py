"""Exact duplicates by the digest index: within a delivery, across deliveries, and after a rerun."""

import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from spark_features.llm.exact_copies import create_index, exact_copies, text_digest, unknown


@pytest.fixture()
def index(spark, scratch):
    name = f"digests_{uuid.uuid4().hex}"
    create_index(spark, name, buckets=3, path=f"{scratch}/index")
    return name


def test_one_row_of_equal_texts_stays(spark, odd_docs, index):
    """Only A-Z lose their case, NULL counts as empty, and of a repeated id one row stays."""
    extra = spark.createDataFrame([(20, "ÄB\U0001f600", "x", 1), (21, "äb\U0001f600", "x", 1), (22, "äB\U0001f600", "x", 1), (23, "", "x", 1)], odd_docs.schema)
    docs = odd_docs.unionAll(extra)
    got = exact_copies(docs, index, "first").collect()
    want = {}
    for r in docs.collect():
        text = "".join(c.lower() if c.isascii() else c for c in r["text"] or "")
        want.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(r["doc_id"])
    assert len(got) == docs.count()
    for digest, ids in want.items():
        rows = [r for r in got if r["text_sha256"] == digest]
        keep = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in rows)
        assert {(r["keep_id"], r["group_size"]) for r in rows} == {(keep, len(ids))}
        assert [r["doc_id"] for r in rows if r["kept"]] == [keep]


def test_later_deliveries_lose_what_is_known(spark, index):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "A")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "new"), (9, "a"), (8, "New")], "doc_id long, text string")

    def kept(docs, delivery):
        return {(r["doc_id"], r["keep_id"]) for r in exact_copies(docs, index, delivery).where("kept").collect()}

    assert kept(first, "first") == {(3, 3), (2, 2)}
    assert kept(second, "second") == {(8, 8)}
    assert kept(first, "first") == {(3, 3), (2, 2)} and kept(second, "second") == {(8, 8)}
    assert kept(second, "third") == set()
    assert spark.table(index).count() == 3 and spark.table(index).select("digest").distinct().count() == 3
    assert exact_copies(first.where("false"), index, "nothing").count() == 0


def test_index_is_read_where_it_lies(spark, scratch):
    """The comparison with known texts shuffles the new digests only; the index is read by bucket."""
    name = f"digests_{uuid.uuid4().hex}"
    create_index(spark, name, path=f"{scratch}/index")
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    exact_copies(docs, name, "first")
    new = docs.select(text_digest(F.col("text")).alias("digest"))
    plan = unknown(new, name)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan and plan.count("Exchange") == 1
