"""Group texts that share most of their five-word shingles.

Each distinct shingle set gets a sketch: registers that hold, on an exponential
scale, how small the smallest of its hashes is.  Sketches of parts merge by
maximum, and two sets agree in a register about as often as they share
shingles.  Texts that agree in a whole band of registers become candidates.
Where few texts meet in a band, the likelihood of how their registers compare
rules out most chance pairs; where many meet, all of similar size stay together.
What is left forms clusters in which full shingle sets are compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .components import components
from .hashing import SubstringHashes, mix
from .rows import map_batches, stored, text_bytes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 75       # percent of the union two texts must share

BANDS, BAND_REGISTERS = 48, 5
SCALE_BASE = 1.001          # registers count steps of this factor
SCALE_START = 4000          # register value of a minimum of 1
LEAST_ESTIMATE = 0.5        # estimated similarity of candidates worth comparing
CROWD = 8                   # sets in one band beyond which pairs are not looked at one by one
BLOCK_SHINGLES = 4_000_000  # shingles compared at once in a task

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, BANDS * BAND_REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer than five words is one shingle; without words it has none.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_WHITE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = SubstringHashes(data).of(starts, ends)
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    joined = np.full(count, size, np.uint64)
    for place in range(size):
        joined = mix(joined) + words[place:place + count]
    return np.unique(mix(joined))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(least, np.multiply.outer(values[start:start + 256], _FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(SCALE_START - np.floor(np.log(exponential) / np.log(SCALE_BASE)), 0, 65535).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, from their registers (one row per pair) and sizes.

    Given the similarity, the chances that a register is larger on one side,
    on the other, or equal follow from the sizes; the estimate is the
    similarity under which the counts seen are likeliest.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u, v = (size / (size_a + size_b) for size in (size_a, size_b))
    most = np.minimum(u / v, v / u)
    grid = np.linspace(0, 1, 101)[None, :] * most[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE), 1e-12)

    larger, smaller = chance(u[:, None] - v[:, None] * grid), chance(v[:, None] - u[:, None] * grid)
    likelihood = above * np.log(larger) + below * np.log(smaller) + equal * np.log(np.maximum(1 - larger - smaller, 1e-12))
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (id, id) that connect every two sets with enough in common, directly or through others.

    Starts from one set, compares it with all not yet reached, goes on from
    those it reaches.  A reached set is never compared as a target again, so a
    dense group costs little more than reading it.  Sets with too few shingles
    that any other set has are like none and left out first.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(flat) + 1, bool)
    able = 100 * np.add.reduceat((np.bincount(flat) > 1)[flat], bounds[:-1], dtype=np.int64) >= percent * sizes
    rest, rest_flat, links = np.flatnonzero(able), flat[np.repeat(able, sizes)], []
    while len(rest):
        queue = [int(rest[0])]
        rest, rest_flat = rest[1:], rest_flat[sizes[rest[0]]:]
        while queue and len(rest):
            at = queue.pop()
            own = flat[bounds[at]:bounds[at + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_flat], np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]), dtype=np.int64)
            marked[own] = False
            near = 100 * common >= percent * (sizes[at] + sizes[rest] - common)
            if near.any():
                found = rest[near]
                links += [(ids[at], ids[i]) for i in found]
                queue += found.tolist()
                rest_flat = rest_flat[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
    return links


def _sketches(docs: DataFrame) -> DataFrame:
    """Per text: ``id``, its number of shingles, a digest of the set and its registers."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, sketches = [], [], []
        for text in text_bytes(batch.column(1)):
            found = shingles(text)
            counts.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sketches.append(registers(found).tobytes() if len(found) else None)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                                          ["id", "n_shingles", "digest", "registers"])

    return map_batches(docs, convert, "id long, n_shingles long, digest binary, registers binary")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets that share a band, each end a struct of ``class`` and ``id``.

    Sets with ``percent`` in common are in one size class or in adjacent ones.
    A link belongs to the higher class of its ends, so that clusters do not
    grow across sizes.  In a band of few sets every pair is a link if it looks
    similar by its registers.  In a crowded band the sets of two adjacent
    classes are all linked to their smallest id: one link for each, not one for
    each pair.  Those links stay however the smallest id looks, because the
    others may be similar to each other and not to it.
    """
    width = 2 * BAND_REGISTERS
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width})))")
    size_class = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.01)).cast("int")
    members = sets.select("id", size_class.alias("class"), F.explode(bands).alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(members.join(shared, "band"), "band-members")

    each = members.where(F.col("members") <= CROWD).groupBy("band").agg(F.collect_list(F.struct("id", "class")).alias("m"))
    links = each.select(F.expr(
        "inline(flatten(transform(m, x -> transform(filter(m, y -> y.id < x.id and abs(y.class - x.class) <= 1), "
        "y -> struct(x.id as id, y.id as first, greatest(x.class, y.class) as class)))))")).distinct()
    side = lambda name, own: sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"size_{own}"), F.col("registers").alias(f"registers_{own}"))
    pairs = links.join(side("id", "a"), "id").join(side("first", "b"), "first").select(
        "id", "first", "size_a", "size_b", "registers_a", "registers_b", "class")

    crowded = members.where(F.col("members") > CROWD).select("band", "id", F.col("class").alias("own"), F.explode(F.expr("array(class, class + 1)")).alias("class"))
    first = crowded.groupBy("band", "class").agg(F.min("id").alias("first"), F.max("own").alias("highest")).where("highest = class")
    together = crowded.join(first, ["band", "class"]).where("id > first").select("id", "first", "class").distinct()

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ends = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(6)], ["id", "first", "class"])
        if not batch.num_rows:
            return ends
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(batch.num_rows, -1) for i in (4, 5))
        likely = estimated_similarity(a, b, batch.column(2).to_numpy(), batch.column(3).to_numpy()) >= LEAST_ESTIMATE
        return ends.filter(pa.array(likely))

    return map_batches(pairs, convert, "id long, first long, class int").unionByName(together).select(
        F.struct("class", "id").alias("a"), F.struct("class", F.col("first").alias("id")).alias("b"))


def _confirmed(docs: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between texts of one cluster whose full shingle sets have enough in common.

    A text may be in the clusters of two size classes.
    A cluster too large for one task is cut into blocks, and every two blocks
    are compared together.
    """
    sized = clusters.join(sets.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.expr("filter(sequence(0L, blocks - 1), b -> b <> own)"))
    placed = sized.join(blocks, "component").withColumn("own", own).select(
        "id", "component", F.transform(others, lambda b: F.struct(F.least("own", b).alias("i"), F.greatest("own", b).alias("j"))).alias("pairs"))

    def shingled(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(text).tobytes() for text in text_bytes(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.large_binary()).cast(pa.binary()), *batch.columns[2:]], ["id", "shingles", "component", "pairs"])

    texts_of = docs.join(placed, "id").select("id", "text", "component", "pairs")
    compared = map_batches(texts_of, shingled, "id long, shingles binary, component long, pairs array<struct<i:long,j:long>>").select(
        "component", F.explode("pairs").alias("pair"), "id", "shingles").select("component", "pair.i", "pair.j", "id", "shingles")

    def link(batches):
        key, ids, found = None, [], []
        for batch in batches:
            for *new, number, hashes in zip(*(column.to_pylist() for column in batch.columns)):
                if new != key and ids:
                    yield _links_batch(link_sets(ids, found, percent))
                    ids, found = [], []
                key = new
                ids.append(number)
                found.append(np.frombuffer(hashes, np.uint64))
        if ids:
            yield _links_batch(link_sets(ids, found, percent))

    order = ["component", "i", "j"]
    return compared.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = LEAST_SIMILARITY) -> DataFrame:
    """For every text: ``key``, ``n_shingles`` and ``component_id``.

    Two texts are linked if they share at least ``percent`` percent of their
    joined shingles; ``component_id`` is the smallest key that links lead to,
    the text's own included.  Null texts and texts without words are linked
    with nothing.  Keys are unique integers; other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(docs), "sketches")
    smallest = F.min(F.struct("id", "n_shingles", "registers")).alias("s")
    sets = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(smallest).select("digest", "s.*"), "shingle-sets")
    clusters = stored(components(_candidates(sets, percent)).select("node.id", F.xxhash64("component").alias("component")), "clusters")
    found = components(_confirmed(docs, sets, clusters, percent))
    groups = sets.join(found, sets["id"] == found["node"], "left").select("digest", F.coalesce("component", "id").alias("group"))
    return sketches.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("group", "id").alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by near-duplicate links; one document of each group is kept."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
