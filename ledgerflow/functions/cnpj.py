"""CNPJ (Brazilian company tax id) helpers, all native Spark expressions.

A CNPJ has 14 digits; the last two are mod-11 check digits.  Three forms are
used across the flow:

* ``normalize_cnpj`` - the join form: drop one trailing ``.0`` (a float
  export artifact), keep digits, left-pad to 14 but never truncate.
  Scientific notation and digit-free text give null.
* ``pad_cnpj`` - the load form: keep digits, left-pad or cut to exactly 14.
* ``is_valid_cnpj`` - check-digit validation on the raw text, without padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CNPJ_LENGTH = 14

# Check-digit weights: first digit over digits 1-12, second over digits 1-13.
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """Delete every character that is not an ASCII digit."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def normalize_cnpj(c) -> Column:
    """Join form of a CNPJ; null for scientific notation or no digits."""
    col = _col(c)
    digits = digits_only(F.regexp_replace(col, r"\.0\z", ""))
    return (F.when(col.isNull() | col.rlike(r"[eE][+-]?[0-9]"), F.lit(None).cast("string"))
            .when(F.length(digits) == 0, F.lit(None).cast("string"))
            .when(F.length(digits) < CNPJ_LENGTH, F.lpad(digits, CNPJ_LENGTH, "0"))
            .otherwise(digits))


def pad_cnpj(c) -> Column:
    """Load form: digits only, left-padded or cut to 14, keeping the leftmost.

    Null stays null; text without digits gives fourteen zeros.
    """
    return F.lpad(digits_only(c), CNPJ_LENGTH, "0")


def _check_digit(digits: Column, weights: list[int]) -> Column:
    """Mod-11 check digit over the first ``len(weights)`` digits.

    The digit string is split once and zipped with the weights, so it is not
    recomputed for every position.
    """
    leading = F.slice(F.split(digits, ""), 1, len(weights))
    products = F.zip_with(leading, F.array(*[F.lit(w) for w in weights]),
                          lambda d, w: (F.ascii(d) - 48) * w)
    total = F.aggregate(products, F.lit(0), lambda acc, x: acc + x)
    remainder = total % 11
    return F.when(remainder < 2, F.lit(0)).otherwise(11 - remainder)


def is_valid_cnpj(c) -> Column:
    """True when the text holds exactly 14 digits, not all equal, with both
    check digits right.  Nothing is padded; null is not valid (never null)."""
    digits = digits_only(c)
    well_formed = (F.length(digits) == CNPJ_LENGTH) & (
        digits != F.repeat(F.substring(digits, 1, 1), CNPJ_LENGTH))
    first_ok = (F.ascii(F.substring(digits, 13, 1)) - 48) == _check_digit(digits, FIRST_DIGIT_WEIGHTS)
    second_ok = (F.ascii(F.substring(digits, 14, 1)) - 48) == _check_digit(digits, SECOND_DIGIT_WEIGHTS)
    return F.coalesce(well_formed & first_ok & second_ok, F.lit(False))
