"""Shared steps of the corpus operators: Arrow batches in tasks and stored tables."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.keys import with_consecutive_id
from ..session import ship_package, stored

_PLACE_BITS = 40  # rows of one file are numbered below this bit


def map_batches(frame: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``convert`` to each Arrow batch of ``frame`` inside the tasks."""
    ship_package(frame.sparkSession)

    def run(batches):
        for batch in batches:
            yield convert(batch)

    return frame.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Each text; null is empty."""
    return [text or "" for text in column.to_pylist()]


def list_array(values: pa.Array, lengths: list[int]) -> pa.ListArray:
    """Cut ``values`` into lists of the given lengths."""
    offsets = [0]
    for length in lengths:
        offsets.append(offsets[-1] + length)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def new_name(frame: DataFrame, name: str) -> str:
    """``name``, or the like if ``frame`` has such a column."""
    while name in frame.columns:
        name += "'"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique integer per row that every later read repeats, and that column's name.

    Rows of a file are known by the file and their place in it.  Other tables
    are stored first, with their texts.
    """
    name = new_name(docs, "row number")
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select("*", place["file_path"].alias(f"{name} file"), place["row_index"].alias(f"{name} place"))
    except AnalysisException:
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name
    files = stored(with_consecutive_id(placed.select(F.col(f"{name} file").alias("file")).distinct(), column="number"), "files")
    row = F.shiftleft("number", _PLACE_BITS) + F.col(f"{name} place")
    # one row per file, a list that planning the scan has held already
    return placed.join(F.broadcast(files), F.col(f"{name} file") == F.col("file")).select(*(docs[f"`{c}`"] for c in docs.columns), row.alias(name)), name
