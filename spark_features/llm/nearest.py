"""Exact search for the vectors with the highest inner products, in pages of M-tree nodes.

An M-tree needs a metric. With one more component, sqrt(m * m - x * x) for the longest length m, all vectors x have the
same length, and the Euclidean distance to a query falls exactly as the inner product rises. A page holds a few
thousand vectors in nodes. Each node has a routing vector, a covering radius, and its entries' distances to the routing
vector. A query takes the nodes in the order of their best possible product, and the triangle inequality rules out
nodes and single entries without computing their products.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_ROWS, NODE_ROWS, QUERIES_PER_BLOCK = 8192, 128, 1024


class Page:
    """One page: its vectors, sorted into nodes around routing vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = lengths.max()
        lifted = np.column_stack([vectors, np.sqrt(self.longest - lengths)])
        routing = lifted[np.random.default_rng(len(ids)).permutation(len(ids))[: -(-len(ids) // NODE_ROWS)]]
        apart = np.sqrt(np.maximum(self.longest * 2 - 2 * lifted @ routing.T, 0))
        node = apart.argmin(axis=1)
        order = np.argsort(node, kind="stable")
        self.ids, self.vectors, self.to_parent = ids[order], vectors[order], apart[np.arange(len(ids)), node][order]
        self.bounds = np.searchsorted(node[order], np.arange(len(routing) + 1))
        self.routing = routing
        self.radius = np.array([self.to_parent[a:b].max(initial=0) for a, b in zip(self.bounds, self.bounds[1:], strict=False)])

    def _ceiling(self, squared: np.ndarray | float, distance: np.ndarray) -> np.ndarray:
        """The highest inner product at ``distance`` from the query, with room for rounding."""
        return (squared + self.longest - distance**2) / 2 * (1 + 1e-12) + 1e-3 + 1e-9 * self.longest

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best entries other than the query's own, ties to smaller ids."""
        squared = query @ query
        to_routing = np.sqrt(np.maximum(squared + self.longest - 2 * (self.routing[:, :-1] @ query), 0))
        promise = self._ceiling(squared, np.maximum(to_routing - self.radius, 0))
        ids, scores, worst = np.empty(0, dtype=np.int64), np.empty(0), -np.inf
        for n in np.argsort(-promise, kind="stable"):
            if promise[n] < worst:
                break
            at = slice(self.bounds[n], self.bounds[n + 1])
            open_ = np.flatnonzero(self._ceiling(squared, np.abs(to_routing[n] - self.to_parent[at])) >= worst) + self.bounds[n]
            open_ = open_[self.ids[open_] != own]
            ids, scores = np.concatenate([ids, self.ids[open_]]), np.concatenate([scores, self.vectors[open_] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            worst = scores[-1] if len(scores) == k else -np.inf
        return ids, scores


def _search(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = np.asarray(row.ids, dtype=np.int64)
                page = Page(ids, np.asarray(row.vectors, dtype=np.float64).reshape(len(ids), -1))
                queries = np.asarray(row.query_vectors, dtype=np.float64).reshape(len(row.query_ids), -1)
                found = [page.search(own, query, k) for own, query in zip(row.query_ids, queries, strict=True)]
                yield pd.DataFrame({
                    "query_id": np.repeat(row.query_ids, [len(ids) for ids, _ in found]),
                    "query_digest": np.repeat([int.from_bytes(blake2b(q.tobytes(), digest_size=8).digest(), "little", signed=True) for q in queries], [len(ids) for ids, _ in found]),
                    "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([scores for _, scores in found]),
                })

    return run


def _gathered(rows: DataFrame, size: int, names: tuple[str, str]) -> DataFrame:
    """Rows (id, vector) in groups of about ``size`` with vectors of equal length, each group as one row of arrays."""
    groups = rows.groupBy(F.size("vector").alias("width")).count().withColumn("groups", F.ceil(F.col("count") / size))
    dealt = rows.withColumn("width", F.size("vector")).join(F.broadcast(groups.select("width", "groups")), "width")
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("groups")))
    both = dealt.groupBy("width", "group").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return both.select("width", F.col("rows.id").alias(names[0]), F.flatten("rows.vector").alias(names[1]))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner products, ties to the smaller id.

    Both tables have columns id (long) and vector (array of doubles, exact integers for exact products). A query is
    compared with every vector of its length except those with its own id. Rows with NULL ids or vectors, or with
    NULL or non-finite components, take no part. Returns query_id, rank (from 1), vec_id and score; fewer than ``k`` rows if
    there are fewer vectors. Equal query rows are answered once, and different vectors with one id each have their own
    ranks. Every block of queries meets every page once; only each page's best ``k`` are shuffled.
    """
    sound = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    pages = _gathered(vectors.select("id", "vector").where(sound), PAGE_ROWS, ("ids", "vectors"))
    blocks = _gathered(queries.select("id", "vector").where(sound).distinct(), QUERIES_PER_BLOCK, ("query_ids", "query_vectors"))
    # Written as a difference, the condition is no key: the pages stay spread out and the blocks travel to them.
    met = pages.crossJoin(blocks.withColumnRenamed("width", "query_width")).where("width - query_width = 0")
    found = met.drop("width", "query_width").mapInPandas(_search(k), "query_id long, query_digest long, vec_id long, score double")
    place = F.expr("row_number() OVER (PARTITION BY query_id, query_digest ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
