"""Per-record tags and device ids.

Tagging is a single projection: every tag kind is an array expression and
the set is their sorted distinct union, so a record never leaves the JVM and
the plan has no shuffle beyond de-duplicating records and the dictionary
lookup for area tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.functions import tags as T
from audience_engine.operators.geo import attach_business_areas

ATTRIBUTE_COLUMNS = tuple(T.ATTRIBUTE_PREFIXES.values())
TAG_COLUMNS = (*ATTRIBUTE_COLUMNS, "keywords", "longitude", "latitude")


def attribute_tags(records: DataFrame) -> DataFrame:
    return records.select("log_id", T.tag_set(T.attribute_tags()).alias("tags"))


def keyword_tags(records: DataFrame) -> DataFrame:
    return records.select("log_id", T.tag_set(T.keyword_tags()).alias("tags"))


def area_tags(records: DataFrame, area_dict: DataFrame) -> DataFrame:
    attached = attach_business_areas(records.select("log_id", "longitude", "latitude"), area_dict)
    return attached.select("log_id", T.tag_set(T.area_tags("area")).alias("tags"))


def collect_ids(records: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    return records.select("log_id", I.id_pairs(ignore=ignore).alias("ids"))


def pick_main_id(records: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    return records.select("log_id", I.main_id(ignore=ignore).alias("mainId"),
                          I.main_kind(ignore=ignore).alias("main_kind"))


def with_areas(records: DataFrame, area_dict: DataFrame) -> DataFrame:
    """Records plus ``geoHash`` and dictionary ``area`` (NULL when unmatched)."""
    return attach_business_areas(records, area_dict)


def with_area_column(records: DataFrame, area_dict: DataFrame | None) -> DataFrame:
    """Records with an ``area``: looked up when a dictionary is given, else kept or NULL."""
    if area_dict is not None:
        return with_areas(records, area_dict)
    if "area" in records.columns:
        return records
    return records.withColumn("area", F.lit(None).cast("string"))


def record_tags():
    """The full tag set of a record with an ``area`` column."""
    return T.tag_set(T.attribute_tags(), T.keyword_tags(), T.area_tags("area"))


def tag_records(records: DataFrame, area_dict: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """(log_id, mainId, ids, tags) per record: the input of identity resolution."""
    return with_areas(records, area_dict).select(
        "log_id",
        I.main_id(ignore=ignore).alias("mainId"),
        I.id_pairs(ignore=ignore).alias("ids"),
        record_tags().alias("tags"),
    )
