"""Recognise texts that are a known licence or licence notice.

Copies of a licence differ in title, case, punctuation, line breaks, copyright
lines and a few spellings.  With those evened out, equal texts have equal digests, so
one join against the digests of the known texts finds every copy.

Known texts lie beside this module: one file per licence, named for it, and
``notices.tsv`` with one-line notices.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ...tables import read_table
from ..rows import map_batches, texts

# A copyright line names a year, a sign or a holder.  A sentence of a licence can
# also be broken before "copyright notice" or an item "(c) You must".
COPYRIGHT_LINE = re.compile(
    r"[\s*#/]*(?:(?i:copyright[\s:,]*(?:\(c\)|©|&copy;|\d{4}|[\[<{])|\(c\)\s*(?:copyright|\d{4})|©|all rights reserved)"
    r"|[Cc]opyright:?\s+(?:by\s+)?(?!(?i:notice|holder|owner|licen[sc]e|law|act|statement|interest|and|or)s?\b)[^\W\d_a-z]"
    r"|\([Cc]\)\s+(?!You\b|The\b)[A-Z][a-z])")

# Evened-out lines that may stand above a licence.
TITLES = {
    "mit license", "the mit license", "mit license mit", "the mit license mit",
    "isc license", "the isc license", "isc license isc", "the isc license isc",
    "bsd license", "the bsd license", "simplified bsd license", "new bsd license", "modified bsd license",
    "bsd 2 clause license", "the bsd 2 clause license", "bsd 2 clause simplified license",
    "bsd 3 clause license", "the bsd 3 clause license", "bsd 3 clause new or revised license",
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # advice on using the licence follows, which many copies leave out

# Spellings counted as equal, applied in this order to lower-case text.
SAME_SPELLING = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-infringement": "noninfringement",
    "merchantibility": "merchantability",
    "http://": "https://",
    "version ": "",
}

_WORD = re.compile(r"[^\W_]+")


def canonical_lines(text: str) -> list[str]:
    """The lines that have words, without copyright lines, evened out."""
    text = "\n".join(line for line in text.split("\n") if not COPYRIGHT_LINE.match(line)).lower()
    for spelling, usual in SAME_SPELLING.items():
        text = text.replace(spelling, usual)
    lines = (" ".join(_WORD.findall(line)) for line in text.split("\n"))
    return [line for line in lines if line]


def whole_text(lines: list[str]) -> str:
    """Evened-out lines as one text, without titles above it; a text of titles only stays."""
    start = next((i for i, line in enumerate(lines) if line not in TITLES), 0)
    return " ".join(lines[start:])


def digest(canonical: str) -> str:
    """Digest of an evened-out text."""
    return hashlib.sha256(canonical.encode()).hexdigest()


def known_licenses() -> dict[str, str]:
    """Licence by digest, of the texts beside this module, also without item numbers or what follows the terms."""
    folder = Path(__file__).parent
    known = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(folder.glob("*.txt"))]
    known += [line.split("\t") for line in (folder / "notices.tsv").read_text(encoding="utf-8").splitlines()]
    forms = lambda text: {text, re.sub(r"(?m)^\d\. ", "", text), text.partition(END_OF_TERMS)[0], "".join(text.partition(END_OF_TERMS)[:2])}
    return {digest(whole_text(canonical_lines(form))): name for name, text in known for form in forms(text)}


def scan_licenses(docs: DataFrame, known: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every text: ``key``, ``digest``, ``license`` if the whole text is one, and ``notices``, the licences its lines name.

    ``known`` maps digests to licences, at most a few thousand.  Null and empty
    texts, and such without words, have a null digest, no licence and no notices.
    """
    licenses = F.broadcast(docs.sparkSession.createDataFrame(list(known.items()), "digest string, license string"))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = [canonical_lines(text) for text in texts(batch.column(1))]
        notices = [sorted({known[found] for line in own if (found := digest(line)) in known}) for own in lines]
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([digest(whole_text(own)) if own else None for own in lines], pa.string()),
            pa.array(notices, pa.list_(pa.string()))], ["key", "digest", "notices"])

    schema = StructType([StructField("key", docs.schema[key].dataType), StructField("digest", StringType()), StructField("notices", ArrayType(StringType()))])
    return map_batches(docs.select(key, text), convert, schema).join(licenses, "digest", "left").select(
        F.col("key").alias(key), "digest", "license", "notices")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents are, or name in a line."""
    return scan_licenses(read_table(spark, sf_dir, "documents"), known_licenses())
