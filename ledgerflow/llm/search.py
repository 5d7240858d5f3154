"""Rank texts for each of a set of queries, exactly, without scoring every pair.

A text is a vector of impacts, one per term, and a query a vector of term
weights; the score is their inner product.  Tasks put their vectors in order of
length and cut them into buckets.  By Cauchy-Schwarz no vector of a bucket can
score more than its longest one's length times the query's, so once a query has
its best texts, the buckets behind are skipped.  Inside a bucket the query's
heaviest terms are summed first and the rest is bounded the same way; only
texts that still may rank are scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .rows import list_array, map_batches, stored, text_bytes

BEST = 10
BUCKET = 1024           # vectors in a bucket
HEAVY_TERMS = 8         # terms summed before the rest is bounded
QUERY_BYTES = 16 << 20  # text of the queries that tasks hold at once; more queries take several passes

# ASCII letters and digits and all other characters beyond ASCII make terms; only A-Z change case.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_NO_ID = (1 << 63) - 1


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


class Queries:
    """Weighted terms of a block of queries."""

    def __init__(self, terms: list[Counter], weights: dict[int, int]):
        self.size = max(weights, default=-1) + 1
        self.vectors = []
        for counts in terms:
            known = sorted((t for t in counts if weights.get(t)), key=lambda t: -weights[t] * counts[t])
            self.vectors.append((np.array(known, np.int64), np.array([weights[t] * counts[t] for t in known], np.int64)))


class Vectors:
    """Impacts of a batch of texts, in order of length and indexed by term."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, terms: np.ndarray, sizes: np.ndarray, n_terms: int):
        rows = np.repeat(np.arange(len(ids)), sizes)
        squares = np.bincount(rows, impacts.astype(float) ** 2, len(ids))
        order = np.argsort(-squares, kind="stable")
        self.ids, self.squares, self.lengths = ids[order], squares[order], np.sqrt(squares[order])
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        entry = np.arange(len(terms)) + np.repeat((np.cumsum(sizes) - sizes)[order] - self.starts[:-1], sizes[order])
        self.terms, self.impacts = terms[entry], impacts[entry]
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), sizes[order])[by_term]
        self.held = self.impacts[by_term]
        self.bounds = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the given vectors; ``weights`` holds one whole number per term."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        firsts = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - firsts, sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[entries]] * self.impacts[entries])])
        return sums[firsts + sizes] - sums[firsts]

    def candidates(self, first: int, last: int, terms: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Vectors from ``first`` to ``last`` that may score ``least`` or more."""
        summed, seen = np.zeros(last - first), np.zeros(last - first)
        for term, weight in zip(terms[:HEAVY_TERMS].tolist(), weights[:HEAVY_TERMS].tolist()):
            posting = slice(self.bounds[term], self.bounds[term + 1])
            a, b = self.bounds[term] + np.searchsorted(self.holders[posting], (first, last))
            at, impacts = self.holders[a:b] - first, self.held[a:b].astype(float)
            summed[at] += weight * impacts
            seen[at] += impacts ** 2
        rest = np.sqrt(np.maximum(self.squares[first:last] - seen, 0)) * np.linalg.norm(weights[HEAVY_TERMS:].astype(float))
        return first + np.flatnonzero((summed + rest) * (1 + 1e-9) + 1 >= least)


def search(batches: Iterator[Vectors], queries: Queries, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``k`` best vectors of all batches for each query; equal scores go by id."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.vectors)
    for vectors in batches:
        for number, (terms, weights) in enumerate(queries.vectors):
            dense = np.zeros(queries.size, np.int64)
            dense[terms] = weights
            length = np.linalg.norm(weights.astype(float)) * (1 + 1e-9)
            ids, scores = best[number]
            for first in range(0, len(vectors.ids), BUCKET):
                least = int(scores[-1]) if len(scores) == k else 1
                if length * vectors.lengths[first] + 1 < least or not len(terms):
                    break
                rows = vectors.candidates(first, min(first + BUCKET, len(vectors.ids)), terms, weights, least)
                found = vectors.scores(rows, dense)
                rows, found = rows[found >= least], found[found >= least]
                ids, scores = np.concatenate([ids, vectors.ids[rows]]), np.concatenate([scores, found])
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
            best[number] = ids, scores
    return best


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per text its number of terms, and the counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, totals, terms, counts, sizes = shared.value, [], [], [], []
        for text in text_bytes(batch.column(1)):
            words = terms_of(text)
            found = Counter(map(known.get, words))
            found.pop(None, None)
            totals.append(len(words))
            terms += found
            counts += found.values()
            sizes.append(len(found))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), list_array(pa.array(terms, pa.int32()), sizes),
                                           list_array(pa.array(counts, pa.int64()), sizes)], ["id", "n", "terms", "counts"])

    return map_batches(docs, convert, "id long, n long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    """The best texts for a block of queries: ``query`` (its place in ``texts``), ``id``, ``score``."""
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(text)) for text in texts]
    vectors = stored(_term_vectors(docs, vocabulary), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_texts, n_terms = totals
    holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    weights = {row["term"]: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * row["n"] + 1))) for row in holders}
    shared = docs.sparkSession.sparkContext.broadcast(Queries(asked, weights))

    def impacts(batch: pa.RecordBatch) -> Vectors:
        ids, n, terms, counts = (batch.column(i) for i in range(4))
        sizes = np.diff(terms.offsets.to_numpy())
        damping = np.array([8 * (25 + 75 * size * n_texts // n_terms) for size in n.to_pylist()], np.int64)
        times = counts.flatten().to_numpy()
        return Vectors(ids.fill_null(_NO_ID).to_numpy(), 1_000_000_000 * times // (1000 * times + np.repeat(damping, sizes)),
                       terms.flatten().to_numpy().astype(np.int64), sizes, shared.value.size)

    def run(batches):
        for query, (ids, scores) in enumerate(search(map(impacts, batches), shared.value, k)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "query long, id long, score long")


def ranked_texts(docs: DataFrame, queries: DataFrame, k: int = BEST, key: str = "doc_id", text: str = "text",
                 query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` texts with the highest score above 0 for each query: ``query_key``, ``rank``, ``key``, ``score``.

    A term weighs more the fewer texts hold it, and counts for less the
    more often it was seen and the longer the text is.  Equal scores go by
    ascending key, a missing key last.  Null and empty texts match nothing, and
    queries without terms get no rows.  Query rows that repeat exactly count
    once.  Keys are integers; only the columns named are read.

    Tasks hold a bounded part of the queries at a time, and the texts are read
    once for each part.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = stored(queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text")).distinct(), "queries")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    kind = asked.schema["item"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        items = docs.sparkSession.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], f"query long, item {kind}")
        best = _search_block(docs, [(row["text"] or "").encode() for row in rows], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(items, "query")
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("item").alias(query_key), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(key), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return ranked_texts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
