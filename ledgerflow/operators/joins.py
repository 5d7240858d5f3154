"""Joins of ledger data to the operator registry.

Single ledger lines are joined to a broadcast registry only after the joined
columns' measured size proves them small; past the bound that join is salted so
that one hot registry id is spread over many tasks.  Joins of summed-up expenses
are left to adaptive execution, which broadcasts the registry's identities when
their shuffled size turns out small, without a scan of its own.
"""

from __future__ import annotations

import weakref
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast, in bytes of its values as text.
BROADCAST_BYTES = 100 << 20


_MEASURED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def text_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df`` written as text, plus eight for each value.

    Remembered for this DataFrame object, so one job that joins the same
    registry several times measures it once; a table read again is a new object.
    """
    if df not in _MEASURED:
        sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 8 for c in df.columns]
        _MEASURED[df] = df.agg(F.sum(reduce(add, sizes))).first()[0] or 0
    return _MEASURED[df]


def bounded_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small; past the bound it is returned unchanged."""
    limit = BROADCAST_BYTES if max_bytes is None else max_bytes
    return F.broadcast(df) if text_bytes(df) <= limit else df


# Salts used when a registry join cannot be broadcast: the hot key's lines
# are spread over this many tasks, and each registry row is copied as often.
JOIN_SALTS = 32


def salted_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     salts: int = JOIN_SALTS) -> DataFrame:
    """Left equi-join that splits hot keys of ``big`` over ``salts`` tasks.

    Every ``big`` row gets a salt from a hash of its own values (stable across
    task retries); every ``small`` row is copied once per salt.  Each ``big``
    row therefore meets all its matches in exactly one salt, so the result
    equals the plain left join, while one key holding a large share of
    ``big`` is spread over ``salts`` shuffle partitions.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    condition = (F.col(big_key) == F.col(small_key)) & (salted_big["_salt"] == copies["_salt"])
    return salted_big.join(copies, condition, "left").drop(salted_big["_salt"]).drop(copies["_salt"])


def identify_lines(lines: DataFrame, registry: DataFrame,
                   id_column: str = "reg_ans", broadcast: bool = True) -> DataFrame:
    """Left join ledger lines to the registry on the registry id as exact text.

    Adds ``registro_operadora``, ``cnpj`` and ``razao_social``.  A repeated
    registry id repeats its lines; a null id matches nothing; unmatched lines
    keep null identity.  The registry projection is broadcast when its
    measured size is small; otherwise the join is salted so that a hot registry id
    does not land in one task.
    """
    ids = registry.select("registro_operadora", "cnpj", "razao_social")
    small = bounded_broadcast(ids) if broadcast else ids
    if small is not ids:
        return lines.join(small, F.col(id_column) == F.col("registro_operadora"), "left")
    return salted_left_join(lines, ids, id_column, "registro_operadora")


def enrich_by_cnpj(expenses: DataFrame, dedup_registry: DataFrame, cnpj_column: str = "cnpj") -> DataFrame:
    """Left join expenses (with a normalized ``cnpj_column``) to a registry that
    has one row per normalized CNPJ (``cnpj``), adding ``registry_id``,
    ``modality`` and ``state``.  Every expense row appears exactly once."""
    dims = dedup_registry.select(
        F.col("cnpj").alias("_cnpj"),
        F.col("registro_operadora").alias("registry_id"),
        F.col("modalidade").alias("modality"),
        F.col("uf").alias("state"))
    return (expenses.join(dims, F.col(cnpj_column) == F.col("_cnpj"), "left")
            .drop("_cnpj"))
