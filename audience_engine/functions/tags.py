"""Tag expressions.

A tag is a prefix followed by a value with no separator, e.g. ``KWsports`` or
``CNxyz``.  Tags form a set per record.  NULL and empty values give no tag;
values are used exactly as stored (no trimming, case kept).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience_engine.functions.text import non_empty, split_tokens

# Prefix of each attribute tag and the log column it takes its value from:
# ad slot type, channel, province, city, gender and age.
ATTRIBUTE_PREFIXES = {
    "AD": "adspacetype",
    "CH": "channelid",
    "PN": "region",
    "CN": "city",
    "GD": "sex",
    "AG": "age",
}
KEYWORD_PREFIX = "KW"
AREA_PREFIX = "A"



def attribute_tags(prefixes: Mapping[str, str] = ATTRIBUTE_PREFIXES) -> Column:
    """array<string> of prefix + value for each non-empty attribute column."""
    items = []
    for prefix, column in prefixes.items():
        value = F.col(column).cast("string")
        items.append(F.when(non_empty(value), F.concat(F.lit(prefix), value)))
    return F.filter(F.array(*items), lambda t: t.isNotNull())


def token_tags(column: Column | str, prefix: str, sep: str = ",") -> Column:
    """prefix + token for each non-empty ``sep`` token of a string column."""
    c = F.col(column) if isinstance(column, str) else column
    return F.transform(split_tokens(c, sep), lambda t: F.concat(F.lit(prefix), t))


def keyword_tags(column: str = "keywords") -> Column:
    return token_tags(column, KEYWORD_PREFIX)


def area_tags(column: str = "area") -> Column:
    return token_tags(column, AREA_PREFIX)


def tag_set(*arrays: Column) -> Column:
    """Sorted distinct union of tag arrays (binary string order)."""
    if not arrays:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.concat(*arrays)))


def format_weighted_tags(tags: Column, decimals: int | None = None) -> Column:
    """Render array<struct<tag, weight>> as "tag:weight,..." in array order.

    ``decimals=None`` writes weights as integers; otherwise with exactly that
    many decimals, rounded half away from zero.
    """
    def render(w: Column) -> Column:
        if decimals is None:
            return w.cast("long").cast("string")
        rounded = F.round(w.cast("decimal(38,18)"), decimals)
        return rounded.cast(f"decimal(38,{decimals})").cast("string")

    return F.array_join(F.transform(tags, lambda t: F.concat(t["tag"], F.lit(":"), render(t["weight"]))), ",")
