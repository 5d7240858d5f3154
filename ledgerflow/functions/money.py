"""Money parsing and exact decimal rounding.

Ledger balances are Brazilian text (``1.234,56``); exported amounts are
dot-decimal (``1234.56``).  Both become ``DECIMAL`` at once, rounded half away
from zero to cents, so sums never go through floating point.  Means are
rounded from exact integer cents, which avoids a second rounding of an
already-rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
AMOUNT = "decimal(15,2)"
TOTAL = "decimal(25,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_decimal(text: Column, dtype: str, lenient: bool) -> Column:
    return text.try_cast(dtype) if lenient else text.cast(dtype)


def parse_comma_money(c, dtype: str = MONEY, lenient: bool = False,
                      thousands: str = ".", decimal: str = ",") -> Column:
    """Delete every thousands mark, turn the decimal mark into ``.`` and cast.

    ``1.234,56`` is 1234.56, ``-0,50`` is -0.50 and ``1234.56`` is 123456.00
    (every dot is a thousands mark).  The cast rounds half away from zero.
    Junk raises unless ``lenient``, which yields null.
    """
    text = F.translate(_col(c), decimal + thousands, ".")
    return _to_decimal(text, dtype, lenient)


def parse_dot_money(c, dtype: str = AMOUNT, lenient: bool = False) -> Column:
    """Dot-decimal text (float exports included) to a rounded decimal."""
    return _to_decimal(_col(c), dtype, lenient)


def ratio_half_away(numerator, denominator, scale: int = 2, dtype: str = MONEY) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    places, exactly.

    Both inputs are decimals or integers and the denominator is non-zero.  The
    quotient is taken with integral division (``div`` truncates the exact
    quotient) on ``|2N| + |D|`` over ``|2D|``, so no intermediate rounding can
    move a value across the half-unit boundary.
    """
    num = (_col(numerator) * (10 ** scale)).cast("decimal(38,2)")
    den = _col(denominator).cast("decimal(38,2)")
    magnitude = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(38,0)") / (10 ** scale)).cast(dtype)


def divide_half_away(total, count, dtype: str = MONEY) -> Column:
    """Mean of ``count`` values summing to ``total``, rounded half away to cents."""
    return ratio_half_away(total, count, 2, dtype)
