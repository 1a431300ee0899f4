"""Column expressions for text: Unicode-aware trimming, blank tests and HTML cleanup.

Spark's ``trim`` removes only the ASCII space, while product data carries tabs, carriage
returns, no-break spaces and other Unicode separators.  Everything here is a built-in
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when trimming or splitting text: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class body.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or whitespace only; null stays null."""
    return trim_ws(c) == F.lit("")


def has_text(c: Column | str) -> Column:
    """True for a non-null string holding at least one non-whitespace character."""
    return F.coalesce(trim_ws(c) != F.lit(""), F.lit(False))


def is_ascii_int(c: Column | str, signed: bool = True) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def parse_ascii_int(c: Column | str, signed: bool = True) -> Column:
    """Parse sign-and-digits text as a 64-bit integer; anything else or overflow is null."""
    col = _col(c)
    return F.when(is_ascii_int(col, signed), col.try_cast("bigint"))


# A finite decimal number as text: digits with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column | str) -> Column:
    """Parse trimmed decimal-number text as a double; non-numeric or non-finite is null."""
    t = trim_ws(c)
    d = F.when(F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False)), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of Unicode whitespace with one space and trim the ends."""
    return trim_ws(F.regexp_replace(_col(c), f"[{WHITESPACE_CLASS}]+", " "))


def strip_tags(c: Column | str) -> Column:
    """Remove every '<' up to and including the next '>'."""
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


def clean_text(c: Column | str) -> Column:
    """Tag-free text with whitespace collapsed; empty results become null."""
    cleaned = collapse_ws(strip_tags(c))
    return F.when(cleaned != F.lit(""), cleaned)
