"""Newest quarters that exist in the data.

The distinct periods are few (four a year), so the newest ``n`` are picked by
a ``limit`` over the distinct ``(year, quarter)`` and the rows are kept with a
broadcast semi join.  Missing quarters are skipped, not counted, and the order
crosses year boundaries (4T2025 precedes 1T2026).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_QUARTERS = 3


def latest_periods(df: DataFrame, n: int = LATEST_QUARTERS,
                   year: str = "year", quarter: str = "quarter") -> DataFrame:
    """The newest ``n`` distinct non-null ``(year, quarter)`` pairs."""
    return (df.select(year, quarter)
            .where(F.col(year).isNotNull() & F.col(quarter).isNotNull())
            .distinct()
            .orderBy(F.desc(year), F.desc(quarter))
            .limit(n))


def keep_latest(df: DataFrame, n: int = LATEST_QUARTERS,
                year: str = "year", quarter: str = "quarter") -> DataFrame:
    """Rows of ``df`` whose period is among the newest ``n``.

    The kept-period table has at most ``n`` rows, so broadcasting it is safe.
    """
    keep = F.broadcast(latest_periods(df, n, year, quarter))
    return df.join(keep, [year, quarter], "left_semi").select(*df.columns)
