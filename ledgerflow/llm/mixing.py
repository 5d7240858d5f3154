"""Mix sources by target weights, in whole blocks of words.

Every source's share of the mix follows its weight, up to a number of repeats
of its own text.  The mix is then dealt in blocks of equal size to shards of
the sources: the next block always goes to the shard with the highest quotient
of claim and blocks held (Sainte-Laguë), which gives whole quotas that follow
the claims without bias to large or small ones.  A shard lays its documents out
in seeded order and fills its quota from the front, starting over when it has
used all of them.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import with_consecutive_id
from ..tables import read_table
from .rows import map_batches, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 16              # words in a block, the step in which quotas can differ
REPEATS = 3             # how often the mix may use a text
SHARD_DOCUMENTS = 10_000
SEED = 11


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (``weight`` and ``source_size``, whole numbers) with ``target``, its words in the mix.

    Targets add up to all sizes and follow the weights.  None exceeds
    ``repeats`` times its source; what that cuts off goes to the others by
    weight, until no target is above.  Only sums reach the driver.
    """
    most = F.col("source_size") * repeats
    level, full = 0.0, -1  # words for each unit of weight; sources that reach their most
    while True:
        at_most = F.col("weight") * F.lit(level) >= most
        sums = sources.agg(
            F.count_if(at_most).alias("full"), F.sum("source_size").alias("all"),
            F.sum(F.when(at_most, most).otherwise(0)).alias("fixed"),
            F.sum(F.when(at_most, 0).otherwise(F.col("weight"))).alias("open")).first()
        if sums["full"] == full or not sums["open"]:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double")))
        full, level = sums["full"], (sums["all"] - sums["fixed"]) / sums["open"]


def apportion(parties: DataFrame, seats: int, keys: list[str]) -> DataFrame:
    """``parties`` (``claim``, ``most``) with ``seats``, dealt by highest quotients ``claim / (2 * held + 1)``.

    At a fixed quotient every party holds a number that rounding gives.  One
    such quotient deals too few seats and another too many; only the seats
    between the two are listed, at most about two per party, and the highest
    of them fill the house.  No party gets more than ``most``; ties go by ``keys``.
    """
    total = parties.agg(F.count("*").alias("n"), F.sum(F.col("claim").cast("decimal(38,6)")).cast("double").alias("claims")).first()
    if not total["claims"]:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    few, many = (max(0.0, (seats + side * total["n"] / 2) / total["claims"]) for side in (-1, 1))

    def held(price: float):
        return F.least(F.col("most"), F.floor(F.col("claim") * F.lit(price) + 0.5).cast("long"))

    bids = parties.select(*keys, "claim", held(few).alias("from"), held(many).alias("to"))
    sure = bids.agg(F.sum("from")).first()[0]
    open_ = bids.where(F.col("to") > F.col("from")).select(*keys, "claim", F.explode(F.sequence("from", F.col("to") - 1)).alias("held"))
    ranked = with_consecutive_id(open_.select(*keys, (F.col("claim") / (2 * F.col("held") + 1)).alias("quotient")),
                                 column="place", order=[F.desc("quotient"), *keys])
    won = ranked.where(F.col("place") <= seats - sure).groupBy(*keys).agg(F.count("*").alias("won"))
    return (parties.join(won, keys, "left")
            .select(*parties.columns, (held(few) + F.coalesce("won", F.lit(0))).alias("seats")))


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                repeats: int = REPEATS, block: int = BLOCK, seed: int = SEED) -> DataFrame:
    """What the mix takes of every document.

    ``weights`` gives each source (``source``, also null) a whole ``weight``.
    Returns ``key``, ``size`` (words of the text), ``source_size``, the
    source's ``target``, ``taken`` (words taken, repeats counted), and the same
    as ``copies`` of the whole text and its first ``part_words`` once more.

    Null and empty texts have size 0 and nothing is taken of them.  Sources
    without a weight weigh 0.  Only the columns named are read.  Results depend
    on the rows and the seed, not on how they are partitioned; rows that repeat
    with their key count each, and are interchangeable.
    """
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(sizes.withColumn("order", F.xxhash64(F.lit(seed), "key")), "document-sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    named = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("long").alias("weight"))
    sources = totals.join(named, F.col("source").eqNullSafe(F.col("weighed")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"), F.ceil(F.col("documents") / SHARD_DOCUMENTS).alias("shards"))
    sources = stored(with_consecutive_id(sources, column="number"), "sources")
    targets = source_targets(sources, repeats).select(F.col("source").alias("known"), "number", "source_size", "target", "shards")

    placed = stored(sizes.join(targets, F.col("source").eqNullSafe(F.col("known")))
                    .select("key", "size", "order", "number", "source_size", "target", F.pmod("order", "shards").alias("shard")), "placed-documents")
    shards = placed.groupBy("number", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("whole"), F.first("target").alias("target"))
    claims = shards.where("shard_size > 0").select(
        "number", "shard", "shard_size", (F.col("target") * F.col("shard_size") / F.col("whole")).alias("claim"),
        F.floor(F.col("shard_size") * repeats / block).alias("most"))
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    quotas = apportion(stored(claims, "claims"), round(words / block), ["number", "shard"]).select(
        "number", "shard", F.expr(f"seats * {block} div shard_size").alias("copies"), F.expr(f"seats * {block} % shard_size").alias("rest"))

    before = Window.partitionBy("number", "shard").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start")))
    mixed = laid.join(quotas, ["number", "shard"], "left").select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("copies", F.lit(0))).otherwise(0).alias("copies"), F.coalesce(part, F.lit(0)).alias("part_words"))
    return mixed.select(key, "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"), "copies", "part_words")


def mixed_texts(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of the mix: ``key`` and ``text``, a row for each copy and one for a part.

    A part ends with its last word.  Keys are unique.
    """
    word = regex.compile(WORD)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, pieces = [], []
        for owner, (whole, copies, words) in enumerate(zip(*(column.to_pylist() for column in batch.columns[1:]))):
            owners += [owner] * (copies + (words > 0))
            pieces += [whole] * copies
            if words:
                pieces.append(whole[:next(islice(word.finditer(whole), words - 1, None)).end()])
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), pa.array(pieces, pa.string())], [key, text])

    kind = docs.schema[key].dataType.simpleString()
    taken = mix.where("taken > 0").select(F.col(key).alias("mixed"), "copies", "part_words")
    joined = docs.select(key, text).join(taken, F.col(key) == F.col("mixed")).select(key, text, "copies", "part_words")
    return map_batches(joined, convert, f"`{key}` {kind}, `{text}` string")


WEIGHTS = [5, 2, 1]  # of the sources in order of their names, over and over


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, their sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, sf_dir, "documents")
    ordered = with_consecutive_id(docs.select("source").distinct(), order=[F.asc_nulls_last("source")], column="place")
    weights = ordered.select("source", F.element_at(F.lit(WEIGHTS), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1).cast("int")).alias("weight"))
    return mix_sources(docs, weights)
