"""Registration dates: ``DD/MM/YYYY`` or ``YYYY-MM-DD``; any other shape is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _parse(col: Column, fmt: str, lenient: bool) -> Column:
    return F.try_to_date(col, fmt) if lenient else F.to_date(col, fmt)


def parse_registry_date(c, lenient: bool = True) -> Column:
    """Parse the two accepted shapes.  A well-shaped impossible date such as
    ``31/02/2020`` is null when ``lenient`` and raises otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col.rlike(DAY_FIRST), _parse(col, "dd/MM/yyyy", lenient))
            .when(col.rlike(ISO), _parse(col, "yyyy-MM-dd", lenient)))
