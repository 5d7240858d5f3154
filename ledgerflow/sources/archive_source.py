"""Ledger archives as a Spark data source.

    register(spark)
    spark.read.format("ledger_archives").load("/data/zips").where("period = '1T2025'")

Each archive is a partition of its own.  Filters on ``period`` and ``year`` are
decided from the file names, so archives of other quarters are never opened.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from ledgerflow.session import local_path, ship_package
from ledgerflow.sinks.files import open_source
from ledgerflow.sources.archives import KNOWN_COLUMNS, ledger_batches

FORMAT = "ledger_archives"
PERIOD = re.compile(r"[1-4]T[0-9]{4}")


@dataclass
class Archive(InputPartition):
    """One archive and what its name says."""
    path: str
    period: str | None

    @property
    def year(self) -> str | None:
        """The digits of the period's year."""
        return self.period and self.period[2:]


def archive_paths(root: str) -> list[str]:
    """Every ``*.zip`` file at any depth below ``root``, by path."""
    if "://" in root and not root.startswith("file:"):
        from pyarrow import fs
        filesystem, inner = fs.FileSystem.from_uri(root)
        scheme = root.split("://")[0]
        found = [f"{scheme}://{entry.path.lstrip('/')}" for entry in filesystem.get_file_info(fs.FileSelector(inner, recursive=True)) if entry.is_file]
    else:
        found = [os.path.join(folder, name) for folder, _, names in os.walk(local_path(root)) for name in names]
    return sorted(path for path in found if path.endswith(".zip"))


def composed(column: pa.Array) -> pa.Array:
    """Text in Unicode NFC; each distinct value is composed once."""
    coded = column.dictionary_encode()
    values = pa.array([unicodedata.normalize("NFC", text) for text in coded.dictionary.to_pylist()], pa.string())
    return values.take(coded.indices)


class ArchiveReader(DataSourceReader):
    """Reads the archives below a folder that pushed filters leave."""

    def __init__(self, root: str):
        self.root = root
        self.wanted: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality filters on what file names tell; return the others to Spark."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute in (("period",), ("year",)):
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted.append((condition.attribute[0], values))
            else:
                yield condition

    def partitions(self) -> list[Archive]:
        """One partition per archive to read."""
        archives = []
        for path in archive_paths(self.root):
            found = PERIOD.search(os.path.basename(path))
            archives.append(Archive(path, found and found[0]))
        return [a for a in archives if all(getattr(a, column) in values for column, values in self.wanted)]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        """The archive's lines in bounded batches."""
        with open_source(partition.path) as file:
            content = file.read()
        for batch in ledger_batches(content, partition.path, KNOWN_COLUMNS):
            same = [pa.array([value] * batch.num_rows, pa.string()) for value in (partition.period, partition.year)]
            texts = [composed(column) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*texts, batch.column(batch.num_columns - 1), *same],
                                             [*KNOWN_COLUMNS, "description", "archive_path", "period", "year"])


class ArchiveSource(DataSource):
    """The ``ledger_archives`` format: every ledger line, with its file's description column and period."""

    @classmethod
    def name(cls) -> str:
        """The format's name."""
        return FORMAT

    def schema(self) -> str:
        """All columns are text."""
        return ", ".join(f"{column} string" for column in [*KNOWN_COLUMNS, "description", "archive_path", "period", "year"])

    def reader(self, schema) -> ArchiveReader:
        """A reader for the folder given to ``load``."""
        return ArchiveReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to ``spark`` and let it push filters down."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
