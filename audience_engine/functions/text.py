"""String helpers shared by ids, tags and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's Character.isWhitespace accepts: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, ogham space mark, the spaces U+2000-U+2006 and
# U+2008-U+200A, line separator, paragraph separator, medium mathematical
# space and the ideographic space U+3000.  No-break spaces are not included.
WHITESPACE = "".join(
    chr(c) for c in (
        [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x1680]
        + list(range(0x2000, 0x2007)) + list(range(0x2008, 0x200B))
        + [0x2028, 0x2029, 0x205F, 0x3000]
    )
)


def is_blank(c: Column) -> Column:
    """True for NULL, "" and strings of white space only (tab, U+3000 included)."""
    return c.isNull() | (F.btrim(c, F.lit(WHITESPACE)) == F.lit(""))


def not_blank(c: Column) -> Column:
    return ~is_blank(c)


def non_empty(c: Column) -> Column:
    """True for a non-NULL, non-empty string (white space counts as content)."""
    return c.isNotNull() & (c != F.lit(""))


def split_tokens(c: Column, sep: str = ",") -> Column:
    """The non-empty ``sep``-separated tokens of ``c``; empty array for NULL.

    Tokens are kept exactly: no trimming and no case folding.
    """
    parts = F.split(c, F.lit(_regex_literal(sep)), -1)
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in sep)
