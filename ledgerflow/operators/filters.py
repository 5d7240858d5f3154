"""Row filters of the expense flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import is_valid_cnpj
from ledgerflow.functions.text import CLAIMS_KEYWORDS, contains_keyword, has_visible_char


def claims_lines(lines: DataFrame, description: str = "descricao",
                 keywords: list[str] = CLAIMS_KEYWORDS) -> DataFrame:
    """Keep lines whose NFC description contains a claims keyword, any case.

    ``subeventos`` matches; ``eventuais`` and ``sinistralidade`` do not; null
    and empty never match.
    """
    return lines.where(contains_keyword(description, keywords))


def passes_quality(name: str = "legal_name", amount: str = "amount", cnpj: str = "cnpj"):
    """The three quality rules: a visible character in the name, a positive
    amount and a valid CNPJ (null fails each)."""
    return (has_visible_char(name)
            & F.coalesce(F.col(amount) > 0, F.lit(False))
            & is_valid_cnpj(cnpj))


def quality_filter(df: DataFrame, name: str = "legal_name", amount: str = "amount",
                   cnpj: str = "cnpj") -> DataFrame:
    """Keep rows that pass all three quality rules."""
    return df.where(passes_quality(name, amount, cnpj))
