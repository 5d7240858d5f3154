"""CSV dialects of the flow: the Latin-1 registry file, staged consolidated
exports read as text or with inferred types, and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sinks.files import BOM, NULL_SENTINEL

# Text that spreadsheet-style readers treat as missing (exact case, untrimmed).
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _text_reader(spark: SparkSession, delimiter: str, encoding: str):
    return (spark.read.option("header", True).option("sep", delimiter).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_SENTINEL).option("emptyValue", "")
            .option("inferSchema", False))


def text_encoding(spark: SparkSession, path: str) -> str:
    """``UTF-8`` if every line of the file is valid in it, else ``ISO-8859-1``."""
    broken = spark.read.text(path).where(~F.is_valid_utf8("value")).limit(1)
    return "ISO-8859-1" if broken.count() else "UTF-8"


def read_registry_file(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The operator registry file: ``;``-separated Latin-1 text with a
    mixed-case header and doubled quotes.  Every column is text, named in
    lower case; a bare empty field is null and a quoted one ``''``."""
    df = _text_reader(spark, ";", encoding).csv(path)
    return df.toDF(*[c.lower().removeprefix(BOM) for c in df.columns])


def read_by_header(spark: SparkSession, path: str, columns: dict[str, str],
                   delimiter: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """A headed CSV as text, columns bound by header name into ``columns``'
    target names and order (never by position).  Null and ``''`` stay apart."""
    df = _text_reader(spark, delimiter, encoding).csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])


def read_inferred(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """A headed CSV with each column's type inferred from its values."""
    return (spark.read.option("header", True).option("sep", delimiter)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("inferSchema", True).csv(path))


def missing_tokens_to_null(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Every text value equal to a missing-value token becomes null; other
    values stay text, so ``0123`` and ``1.0`` keep their digits."""
    return df.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in df.columns])
