"""Nearest neighbours by cosine, through a forest of hash prefixes.

Each tree gives a vector a long string of bits, one per random hyperplane, and
keeps the strings sorted.  Vectors that share a long prefix with the query's
string are likely near it.  A search descends to the longest prefix found in
any tree, then ascends in all trees at once, a bit at a time, until enough
candidates share the prefix; those are compared exactly.

Vectors are dealt into blocks of a fixed size with a forest each, so a search
costs and finds the same share however many blocks there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table

NEIGHBORS = 5
QUERY_STEP = 50

TREES = 40
BITS = 24
BLOCK = 8192            # vectors in one forest
QUERIES = 4096          # queries answered in one task
CANDIDATE_SHARE = 0.8   # matches over all trees before a search stops, per vector of the block
SEED = 20240917


def hash_keys(vectors: np.ndarray, trees: int = TREES, bits: int = BITS) -> np.ndarray:
    """Bit strings of unit ``vectors``, one column per tree, first bit highest."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], trees * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), trees, bits)
    return signs @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))


class PrefixForest:
    """Sorted bit strings of one block of unit vectors."""

    def __init__(self, vectors: np.ndarray):
        keys = hash_keys(vectors)
        self.order = np.argsort(keys, axis=0, kind="stable").T
        self.keys = np.take_along_axis(keys.T, self.order, axis=1)
        self.wanted = max(1, math.ceil(CANDIDATE_SHARE * len(vectors)))

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """Positions of the vectors to compare with each query: ``least`` different ones, or all if there are fewer."""
        keys = hash_keys(queries)
        low = np.empty((len(queries), len(self.keys)), np.int64)
        high, pending = low.copy(), np.arange(len(queries))
        for free in range(BITS + 1):  # bits given up while ascending
            first = keys[pending] >> free << free
            for tree, sorted_keys in enumerate(self.keys):
                low[pending, tree] = np.searchsorted(sorted_keys, first[:, tree])
                high[pending, tree] = np.searchsorted(sorted_keys, first[:, tree] + (1 << free))
            matches = high[pending] - low[pending]  # a tree holds each vector once
            pending = pending[(matches.sum(axis=1) < self.wanted) | (matches.max(axis=1) < least)]
            if not len(pending):
                break
        found = []
        for query in range(len(queries)):
            near = np.zeros(self.order.shape[1], bool)
            for tree, order in enumerate(self.order):
                near[order[low[query, tree]:high[query, tree]]] = True
            found.append(np.flatnonzero(near))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def search_block(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of one block for each of its queries.

    Rows: ``id``, ``vector`` and ``is_query``; a query is not its own neighbour.
    """
    asked = rows["is_query"].to_numpy()
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.flatnonzero(~asked)
    order = order[np.argsort(ids[order], kind="stable")]
    base, base_ids, base_lengths, queries = vectors[order], ids[order], lengths[order], np.flatnonzero(asked)
    found: list[tuple[int, int, float]] = []
    if len(order) and len(queries):
        forest = PrefixForest(base / base_lengths[:, None])
        for query, near in zip(queries, forest.candidates(vectors[queries] / lengths[queries, None], k + 1)):
            near = near[base_ids[near] != ids[query]]
            scores = (base[near] * vectors[query]).sum(axis=1) / (base_lengths[near] * lengths[query])
            best = np.argsort(-scores, kind="stable")[:k]
            found += [(ids[query], base_ids[near[i]], scores[i]) for i in best]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBORS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the cosine in double precision; ties go to the smaller id.  A
    query's own id is left out; with fewer candidates all are returned.
    Vectors that are null, zero, or hold null or non-finite components take no
    part.  All others must have one length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.expr(f"`{vector}` is not null and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                   f"and exists(`{vector}`, x -> x <> 0)")
    columns = [F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")]
    base, asked = vectors.where(whole).select(*columns), queries.where(whole).select(*columns)
    blocks, asked_blocks = (max(1, math.ceil(frame.count() / size)) for frame, size in ((base, BLOCK), (asked, QUERIES)))

    def dealt(frame: DataFrame, own: str, n: int, other: str, others: int, is_query: bool) -> DataFrame:
        return frame.select("*", F.lit(is_query).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    rows = dealt(base, "block", blocks, "asked", asked_blocks, False).unionByName(dealt(asked, "asked", asked_blocks, "block", blocks, True))
    found = rows.groupBy("block", "asked").applyInArrow(
        lambda table: search_block(table, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
