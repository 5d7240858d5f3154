"""Single-file exports: a comma CSV (optionally with byte-order mark) and a
deflated ZIP holding one named CSV member.

Spark's CSV writer produces one part file per partition and cannot write a
byte-order mark or a ZIP container, while these exports are single files by
definition.  The rows are therefore streamed, in order, through one task that
writes the file to shared storage - never through the driver.  Each task
attempt writes under its own temporary name and renames the finished file into
place, so a retried or speculative attempt never leaves a mixed file.  The
exported tables are aggregates (one row per operator and quarter, or per
operator and state), so their size is bounded by the number of operators and
quarters, not by the ledger volume.
"""

from __future__ import annotations

import decimal
import io
import os
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import local_path, ship_package

BOM = "\ufeff"
# Text no field holds: set as the reader's null marker, it leaves bare empty
# fields null while a quoted empty field reads as ''.
NULL_SENTINEL = "\u0000<null>\u0000"


def csv_field(value) -> str:
    """One CSV field: null is empty, an empty string is ``""``, decimals are in
    plain notation, and text holding a comma, quote or line break is quoted
    with doubled quotes."""
    if value is None:
        return ""
    if isinstance(value, decimal.Decimal):
        return format(value, "f")
    text = str(value)
    if text == "":
        return '""'
    if any(ch in text for ch in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _csv_column(column: pa.Array) -> pa.Array:
    """The column's fields as ``csv_field`` gives them; text is handled a whole column at a time."""
    if not pa.types.is_string(column.type):
        return pa.array([csv_field(value) for value in column.to_pylist()], pa.string())
    special = pc.match_substring_regex(column, '[,"\n\r]|^$')
    if pc.any(special).as_py():
        quoted = pc.binary_join_element_wise('"', pc.replace_substring(column, '"', '""'), '"', "")
        column = pc.if_else(special, quoted, column)
    return pc.fill_null(column, "")


def csv_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """CSV lines of Arrow record batches, in order."""
    for batch in batches:
        if batch.num_rows:
            *first, last = map(_csv_column, batch.columns)
            yield from pc.binary_join_element_wise(*first, pc.binary_join_element_wise(last, "\n", ""), ",").to_pylist()


def _filesystem(path: str):
    """(Arrow file system or None for local paths, path inside it)."""
    if "://" in path and not path.startswith("file:"):
        from pyarrow import fs
        return fs.FileSystem.from_uri(path)
    return None, local_path(path)


def _open_target(path: str):
    """Open ``path`` for writing: a local (or mounted) path, or any URI
    Arrow's file systems understand (``hdfs://``, ``s3://``, ...)."""
    filesystem, inner = _filesystem(path)
    if filesystem is not None:
        return filesystem.open_output_stream(inner)
    parent = os.path.dirname(inner)
    if parent:
        os.makedirs(parent, exist_ok=True)
    return open(inner, "wb")


def _publish(temporary: str, final: str) -> None:
    """Move a finished file into place in one rename."""
    filesystem, src = _filesystem(temporary)
    _fs, dst = _filesystem(final)
    if filesystem is not None:
        filesystem.move(src, dst)
    else:
        os.replace(src, dst)


def _attempt_path(path: str) -> str:
    """A name of this task attempt's own, so concurrent attempts never share a file."""
    from pyspark import TaskContext
    return f"{path}.attempt-{TaskContext.get().taskAttemptId()}"


class ZipCsv:
    """A ZIP archive being written: texts by name, then one deflated CSV member with a byte-order mark."""

    def __init__(self, path: str, member: str, header: list[str], notes: dict[str, str] | None = None, bom: bool = True):
        self._raw = _open_target(path)
        self._zip = zipfile.ZipFile(self._raw, "w", zipfile.ZIP_DEFLATED)
        for name, text in (notes or {}).items():
            self._zip.writestr(name, text)
        self._text = io.TextIOWrapper(self._zip.open(member, "w", force_zip64=True), encoding="utf-8", newline="")
        self._text.write((BOM if bom else "") + ",".join(map(csv_field, header)) + "\n")

    def write(self, batch: pa.RecordBatch) -> None:
        """Append the rows of ``batch``."""
        self._text.writelines(csv_lines(iter([batch])))

    def close(self) -> None:
        """Finish the member and the archive."""
        self._text.close()
        self._zip.close()
        self._raw.close()


def _writer(path: str, header: list[str], bom: bool, member: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        temporary = _attempt_path(path)
        if member is None:
            with _open_target(temporary) as raw, io.TextIOWrapper(raw, encoding="utf-8", newline="") as sink:
                sink.write((BOM if bom else "") + ",".join(map(csv_field, header)) + "\n")
                for batch in batches:
                    sink.writelines(csv_lines(iter([batch])))
                    count += batch.num_rows
        else:
            archive = ZipCsv(temporary, member, header, bom=bom)
            for batch in batches:
                archive.write(batch)
                count += batch.num_rows
            archive.close()
        _publish(temporary, path)
        yield pa.RecordBatch.from_pydict({"rows": [count]})
    return run


def _write_single(df: DataFrame, path: str, header: list[str] | None, bom: bool,
                  member: str | None, order: list | None) -> int:
    ship_package(df.sparkSession)
    write = _writer(path, list(header or df.columns), bom, member)
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    result = one.mapInArrow(write, "rows bigint").collect()
    if not result:  # no rows, no task: the header is written all the same
        none = df.sparkSession.range(0, 1, 1, 1)
        result = none.mapInArrow(lambda batches: write(batch.slice(0, 0) for batch in batches), "rows bigint").collect()
    return int(sum(r["rows"] for r in result))


def write_csv_file(df: DataFrame, path: str, header: list[str] | None = None, bom: bool = True,
                   order: list | None = None) -> int:
    """Overwrite ``path`` with ``df`` as one comma CSV; returns rows written.

    ``order`` holds the columns to sort the file by.
    """
    return _write_single(df, path, header, bom, None, order)


def write_zip_csv(df: DataFrame, path: str, member: str, header: list[str] | None = None,
                  bom: bool = True, order: list | None = None) -> int:
    """Overwrite ``path`` with a ZIP archive holding ``df`` as one deflated CSV
    member named ``member``; returns rows written."""
    return _write_single(df, path, header, bom, member, order)


# ---------------------------------------------------------------- reading back

READ_BLOCK = 16 << 20  # bytes of CSV parsed at once; no row may be longer


def open_source(path: str):
    """Open ``path`` for reading from any place in it."""
    filesystem, inner = _filesystem(path)
    return filesystem.open_input_file(inner) if filesystem is not None else open(inner, "rb")


def member_batches(file, member: str, names: list[str], delimiter: str = ",") -> Iterator[pa.RecordBatch]:
    """The named columns of a CSV member as text, unpacked and parsed a block at a time."""
    with zipfile.ZipFile(file) as book, book.open(member) as data:
        yield from pacsv.open_csv(
            data, read_options=pacsv.ReadOptions(block_size=READ_BLOCK, use_threads=False),
            parse_options=pacsv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
            convert_options=pacsv.ConvertOptions(
                include_columns=names, column_types={n: pa.string() for n in names},
                null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))


def zip_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` of every ZIP archive at or below ``path``, dealt to tasks by size; contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
            .load(path).select("path"))


def read_zip_members(archives: DataFrame, member: str, columns: dict[str, str], delimiter: str = ",", keep: list[str] = ()) -> DataFrame:
    """Rows of the CSV ``member`` of every archive in ``archives`` (``path``), as text.

    ``columns`` maps header names in the file to output names; columns bind by
    name, never position.  A bare empty field is null, a quoted one ``''``.
    Text columns of ``archives`` named in ``keep`` come first, repeated for each
    row.  A task holds one block of one member at a time, however large it is.
    """
    ship_package(archives.sparkSession)
    names, outputs = list(columns), [*keep, *columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *kept in zip(*(column.to_pylist() for column in batch.columns)):
                with open_source(path) as file:
                    for part in member_batches(file, member, names, delimiter):
                        same = [pa.array([value] * part.num_rows, pa.string()) for value in kept]
                        yield pa.RecordBatch.from_arrays([*same, *part.columns], outputs)

    return archives.select("path", *keep).mapInArrow(run, ", ".join(f"`{name}` string" for name in outputs))


def read_zip_csv(spark: SparkSession, path: str, member: str, columns: dict[str, str],
                 delimiter: str = ",") -> DataFrame:
    """``read_zip_members`` for the ZIP at ``path``, or for all below that folder."""
    return read_zip_members(zip_files(spark, path), member, columns, delimiter)


def read_csv_text(spark: SparkSession, path: str, delimiter: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV with a header as text: doubled quotes, embedded line breaks,
    nothing trimmed, a bare empty field null and a quoted one ``''``."""
    return (spark.read.option("header", True).option("sep", delimiter).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_SENTINEL).option("emptyValue", "")
            .option("enforceSchema", False).option("inferSchema", False)
            .csv(path))


# ---------------------------------------------------------------- distributed CSV

PACKED_ROWS = 1_000_000  # rows of a compressed part file, which one task reads alone


def write_csv_folder(df: DataFrame, folder: str, header: list[str] | None = None, bom: bool = False, packed: bool = False) -> None:
    """Write ``df`` with Spark's CSV writer as a folder of part files, each
    with a header, in parallel and without Python.

    For exports whose size grows with the ledger.  Text is written unchanged
    (no trimming), null as an empty field, an empty string as ``""``, and
    fields holding a comma, quote or line break are quoted with doubled
    quotes.  With ``bom`` every part file starts with the byte-order mark:
    it is written as the first character of the header line.  ``packed``
    compresses the part files with gzip, for exports of single ledger lines,
    whose text is many times larger than the table it comes from.
    """
    names = list(header or df.columns)
    if bom:
        names[0] = BOM + names[0]
    writer = df.toDF(*names).write.mode("overwrite")
    if packed:
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", PACKED_ROWS)
    (writer.option("header", True).option("sep", ",").option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(folder))
