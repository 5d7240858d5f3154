"""Text helpers: Unicode NFC, claims keywords, blank checks, header names.

NFC runs in the JVM through ICU's normalizer (shipped with Spark), called with
``reflect``; ASCII-only values skip the call because NFC leaves them unchanged.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claims accounts: the description names events or claims.
CLAIMS_KEYWORDS = ["evento", "sinistro"]
# Substrings that mark a ledger header as the account description column.
DESCRIPTION_HINTS = ["descricao", "ds_", "dsconta"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _joining_marks(letter: str) -> str:
    """Pattern of combining marks of which NFC joins one with the ``letter`` before them.

    A mark joins if no other of its combining class stands between.
    """
    marks = [chr(code) for code in range(0x300, 0x370)]
    joining = [mark for mark in marks if not unicodedata.normalize("NFC", letter + mark).startswith(letter)]
    written = lambda chosen: "".join(f"\\u{ord(mark):04x}" for mark in chosen)
    return "|".join(
        f"[\\p{{Mn}}&&[^{written(m for m in marks if unicodedata.combining(m) in (0, kind))}]]*"
        f"[{written(m for m in joining if unicodedata.combining(m) == kind)}]"
        for kind in sorted(set(map(unicodedata.combining, joining))))


def keyword_pattern(keywords: list[str] = CLAIMS_KEYWORDS) -> str:
    """Case-insensitive pattern that finds any of the ASCII keywords in text as NFC would leave it.

    NFC can only take a match away, by joining the keyword's last letter with
    marks after it, so the text itself need not be normalized.
    """
    return "(?iu)(" + "|".join(f"{re.escape(k)}(?!{_joining_marks(k[-1]) or '(?!)'})" for k in keywords) + ")"


def is_ascii(c) -> Column:
    """True when every character is ASCII (one byte per character in UTF-8)."""
    col = _col(c)
    return F.octet_length(col) == F.length(col)


def nfc(c) -> Column:
    """Unicode NFC of a string column; null stays null, ASCII is returned as is."""
    col = _col(c)
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False))
    return F.when(col.isNull(), F.lit(None).cast("string")).when(is_ascii(col), col).otherwise(composed)


def contains_keyword(c, keywords: list[str] = CLAIMS_KEYWORDS) -> Column:
    """True when the NFC text contains a keyword, ignoring case; null never matches."""
    return F.coalesce(_col(c).rlike(keyword_pattern(keywords)), F.lit(False))


def has_visible_char(c) -> Column:
    """True when the text has a character that is not whitespace: Unicode
    white space plus the ASCII separators U+001C-U+001F, the characters a
    ``str.strip()`` removes."""
    return F.coalesce(_col(c).rlike(r"(?U)[^\s\x1c-\x1f]"), F.lit(False))


def visible_text(c) -> Column:
    """The text without the white space around it; null when nothing is left."""
    return F.nullif(F.regexp_replace(_col(c), r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""), F.lit(""))


def normalize_header(name: str) -> str:
    """Normalized ledger header: strip, lower-case, spaces to ``_``, then drop
    characters other than letters, digits and ``_`` (accented letters stay)."""
    text = name.strip().lower().replace(" ", "_")
    return re.sub(r"[^\w]", "", text)


def description_column(headers: list[str], hints: list[str] = DESCRIPTION_HINTS) -> str | None:
    """First normalized header containing a description hint, or None."""
    for h in headers:
        if any(hint in h for hint in hints):
            return h
    return None
