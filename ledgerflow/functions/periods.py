"""Quarter labels such as ``1T2025`` (first quarter of 2025).

Periods are compared through ``(year, quarter)`` or the ordinal
``year * 4 + quarter - 1``, never through the label text: ``4T2024`` sorts
after ``1T2025`` as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A label inside a file name: quarter digit, a capital T and four year digits.
LABEL_IN_NAME = r"([1-4]T([0-9]{4}))"
# A whole staged label, nothing before or after (no trailing newline either).
LABEL_EXACT = r"\A[1-4]T[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path) -> Column:
    """The file name: text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def period_from_path(path) -> Column:
    """First ``[1-4]T<yyyy>`` in the last path segment (case-sensitive), else null."""
    return F.nullif(F.regexp_extract(last_segment(path), LABEL_IN_NAME, 1), F.lit(""))


def year_text(label) -> Column:
    """The four year digits of a label, as text."""
    return F.substring(_col(label), 3, 4)


def label_year(label) -> Column:
    """Year of a label as an integer (null when not digits)."""
    return F.substring(_col(label), 3, 4).try_cast("int")


def label_quarter(label) -> Column:
    """Quarter of a label as an integer (null when not a digit)."""
    return F.substring(_col(label), 1, 1).try_cast("int")


def is_exact_label(label) -> Column:
    """True for a well-formed label such as ``2T2025``; null input gives null."""
    return _col(label).rlike(LABEL_EXACT)


def ordinal(year, quarter) -> Column:
    """Monotone quarter number: consecutive quarters differ by one."""
    return _col(year) * 4 + _col(quarter) - 1


def label(year, quarter) -> Column:
    """``<q>T<yyyy>`` from integer year and quarter."""
    return F.concat(_col(quarter).cast("string"), F.lit("T"),
                    F.lpad(_col(year).cast("string"), 4, "0"))


def period_key(year, quarter) -> Column:
    """``yyyy-q`` text; null when either part is null."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(quarter).cast("string"))
