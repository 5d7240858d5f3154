"""Surrogate keys for loaded rows.

``monotonically_increasing_id`` numbers the rows of each task without a shuffle
or a single-task pass, but leaves gaps between tasks.  So the rows are stored
with those numbers first, and each partition's rows are then moved down to
follow those of the partitions before it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

_PARTITION_BITS = 33  # monotonically_increasing_id counts rows below this bit and partitions above it


def with_consecutive_id(df: DataFrame, offset: int = 0, column: str = "id", order: list[Column] = ()) -> DataFrame:
    """Prepend a bigint ``column`` that counts the rows from ``offset + 1`` without gaps.

    With ``order`` the rows are numbered in that order: ranges of it are dealt
    to tasks and sorted there, so it should tell rows apart well enough to split
    them.  The rows are written once, and only a row count per
    partition reaches the driver; no task sees all rows.
    """
    place = f"{column} before moving"
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(df.withColumn(place, F.monotonically_increasing_id()), "numbered-rows")
    partition = F.shiftright(place, _PARTITION_BITS)
    counts = sorted((r["partition"], r["n"]) for r in rows.groupBy(partition.alias("partition")).agg(F.count("*").alias("n")).collect())
    before = accumulate((n for _, n in counts), initial=offset)
    moves = [(number, first + 1 - (number << _PARTITION_BITS)) for (number, _), first in zip(counts, before)]
    moved = F.broadcast(df.sparkSession.createDataFrame(moves, "`its partition` bigint, `its move` bigint"))
    return (rows.join(moved, partition == F.col("its partition"))
            .select((F.col(place) + F.col("its move")).alias(column), *df.columns))
