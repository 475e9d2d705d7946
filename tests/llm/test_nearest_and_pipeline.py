import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from spark_features.llm import nearest
from spark_features.llm.queries import nearest_embeddings


def brute(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = vectors @ vectors[ids.index(q)]
        best = sorted((-int(s), i) for s, i in zip(scores, ids, strict=True) if i != q)[:k]
        out |= {(q, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


def test_top_products_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-250, 250, (900, 12)), np.repeat(rng.integers(-250, 250, (1, 12)), 100, axis=0)]).astype(float)
    ids = [int(i) for i in rng.permutation(1000)]
    rows = [(i, [float(x) for x in v]) for i, v in zip(ids, vectors, strict=True)]
    odd = [(5000, None), (5050, [float("nan")] * 12), (5100, [None] * 12), (None, [1.0] * 12), (5150, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    want = brute(ids, vectors, [i for i in ids if i % 50 == 0], 5)
    for size in (nearest.PAGE_ROWS, 150):
        monkeypatch.setattr(nearest, "PAGE_ROWS", size)
        got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_products(table, table.where("id % 50 = 0"), 5).collect()}
        assert got == want
    assert nearest.top_products(table.where("id < 3"), table.where("id = 0"), 5).count() == 2
    assert nearest.top_products(table.where("false"), table.where("false"), 5).count() == 0


def test_repeated_query_rows_keep_all_ranks(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(10)], "id long, vector array<double>")
    queries = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [-1.0, 0.0])], "id long, vector array<double>")
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in nearest.top_products(table, queries, 3).collect())
    assert got == [(0, 1, 9), (0, 2, 8), (0, 3, 7), (1, 1, 0), (1, 1, 9), (1, 2, 2), (1, 2, 8), (1, 3, 3), (1, 3, 7)]


def test_embedding_query(spark, sf_small):
    rows = sorted(spark.read.parquet(sf_small + "/embeddings.parquet").select("vec_id", "embedding").collect())
    vectors = np.floor(np.array([r["embedding"] for r in rows], dtype=np.float64) * 256)
    ids = [r["vec_id"] for r in rows]
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_embeddings(spark, sf_small).collect()}
    assert got == brute(ids, vectors, [i for i in ids if i % 50 == 0], 5)


def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    clashing = ("score", "secrets", "row_key", "key", "a.b", "component_id")
    extra = docs.select("*", *[F.lit(c).alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, extra, sf_small)
        assert 0 < kept.count() and stage(spark, extra.where("false"), sf_small).count() == 0, name
        if stage is not corpus_pipeline.pack_sequences:
            assert kept.columns == extra.columns and kept.count() <= docs.count(), name
            assert kept.select(*[F.col(f"`{c}`") for c in clashing]).distinct().collect() == [clashing], name
    packed = corpus_pipeline.run(spark, sf_small)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()


def test_nearly_empty_texts_are_poor(spark, sf_small):
    good = spark.read.parquet(sf_small + "/labels.parquet").where("quality = 1").join(spark.read.parquet(sf_small + "/documents.parquet"), "doc_id").where("length(text) > 300").first()["text"]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "click here"), (6, "???"), (7, good)], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_poor_texts(spark, docs, sf_small).collect()] == [7]


def test_filters_reach_repeated_and_unnamed_rows(spark, sf_small):
    item = spark.read.parquet(sf_small + "/benchmark.parquet").where("length(text) > 60").first()["text"]
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(7, text), (7, text), (5, text), (None, text), (None, "a text of its own without any id"), (None, "a text of its own without any id"), (8, f"so {item}"), (None, f"so {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf_small).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, text), rows[4], rows[6]], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf_small).collect()
    assert sorted(map(tuple, clean), key=str) == sorted(rows[:6], key=str)
