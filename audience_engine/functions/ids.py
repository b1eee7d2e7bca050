"""Device-id expressions over the twelve id columns of the ad log."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import md5, sha1

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.text import is_blank, not_blank

# The device-id columns of the ad log in priority order: each raw id is
# followed by its md5 and sha1 digests.
ID_COLUMNS = (
    "imei", "imeimd5", "imeisha1",
    "mac", "macmd5", "macsha1",
    "openudid", "openudidmd5", "openudidsha1",
    "idfa", "idfamd5", "idfasha1",
)

# Placeholder ids that collectors send when the real one is hidden: the
# all-zero advertising id (limited ad tracking) and the fixed MAC address
# mobile systems report to apps.
PLACEHOLDER_IDS = ("00000000-0000-0000-0000-000000000000", "02:00:00:00:00:00")

# All forms in which a hidden id is sent, in lower case: as it is, as a digest, or as the word null.
HIDDEN_IDS = ("null", *PLACEHOLDER_IDS, *(make(v.encode()).hexdigest() for v in PLACEHOLDER_IDS for make in (md5, sha1)))

ID_STRUCT = "struct<kind:string,value:string>"


def is_hidden(value: Column) -> Column:
    """True for NULL, blank and hidden ids, in either case."""
    return is_blank(value) | F.lower(value).isin(*HIDDEN_IDS)


def without_hidden_ids(records: DataFrame) -> DataFrame:
    """The records with NULL in place of every hidden id, so that it links nobody."""
    return records.withColumns({c: F.when(~is_hidden(F.col(c)), F.col(c)) for c in ID_COLUMNS})


def usable_id(column: str, ignore: Sequence[str] = ()) -> Column:
    """The column's value when it is not blank and not ignored, else NULL."""
    c = F.col(column)
    cond = not_blank(c)
    if ignore:
        cond = cond & ~c.isin(list(ignore))
    return F.when(cond, c)


def id_pairs(columns: Sequence[str] = ID_COLUMNS, ignore: Sequence[str] = ()) -> Column:
    """array<struct<kind, value>> of the usable ids, in column priority order."""
    items = F.array(*[
        F.struct(F.lit(name).alias("kind"), usable_id(name, ignore).alias("value"))
        for name in columns
    ])
    return F.filter(items, lambda p: p["value"].isNotNull())


def main_id(columns: Sequence[str] = ID_COLUMNS, ignore: Sequence[str] = ()) -> Column:
    """Value of the first usable id in priority order; NULL when there is none."""
    return F.coalesce(*[usable_id(name, ignore) for name in columns])


def main_kind(columns: Sequence[str] = ID_COLUMNS, ignore: Sequence[str] = ()) -> Column:
    """Name of the column :func:`main_id` takes its value from."""
    return F.coalesce(*[F.when(usable_id(name, ignore).isNotNull(), F.lit(name)) for name in columns])


def kind_rank(kind: Column, columns: Sequence[str] = ID_COLUMNS) -> Column:
    """Priority of an id kind: 0 for the first column; unknown kinds rank last."""
    rank = F.lit(len(columns))
    for i, name in reversed(list(enumerate(columns))):
        rank = F.when(kind == F.lit(name), F.lit(i)).otherwise(rank)
    return rank
