"""``Column -> Column`` helpers; all but NFC are plain Spark expressions."""

from ledgerflow.functions.cnpj import digits_only, is_valid_cnpj, normalize_cnpj, pad_cnpj
from ledgerflow.functions.dates import parse_registry_date
from ledgerflow.functions.money import (divide_half_away, parse_comma_money, parse_dot_money, ratio_half_away)
from ledgerflow.functions.periods import (is_exact_label, label, label_quarter, label_year, last_segment, ordinal,
                                          period_from_path, period_key, year_text)
from ledgerflow.functions.text import (contains_keyword, description_column, has_visible_char, is_ascii, nfc,
                                       normalize_header)

__all__ = [
    "digits_only", "is_valid_cnpj", "normalize_cnpj", "pad_cnpj", "parse_registry_date",
    "divide_half_away", "parse_comma_money", "parse_dot_money", "ratio_half_away",
    "is_exact_label", "label", "label_quarter", "label_year", "last_segment", "ordinal",
    "period_from_path", "period_key", "year_text",
    "contains_keyword", "description_column", "has_visible_char", "is_ascii", "nfc", "normalize_header",
]
