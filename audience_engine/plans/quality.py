"""Collector-quality, keyword and sketch-based reports over the ad log and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.functions.geohash import with_geohash
from audience_engine.functions.tags import keyword_tags, tag_set
from audience_engine.operators import quality as Q
from audience_engine.operators import sketches as S
from audience_engine.operators.ranking import top_k_with_ties
from audience_engine.sources.tables import log_records, require_table

DIMS = ("region", "city")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_table(spark, data_dir, "adlog")


def device_id_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id column: records, NULLs, blanks, distinct usable values and records of the top value."""
    return Q.device_id_quality(log_records(_log(spark, data_dir), I.ID_COLUMNS))


def delivery_duplicates_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: delivered rows, distinct records and repeated deliveries."""
    return Q.delivery_duplicates_by_day(_log(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: records, those arriving over an hour late, and the longest delay in seconds."""
    return Q.late_arrivals_by_day(log_records(_log(spark, data_dir), ["ts", "recv_ts"]))


def _keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_records(_log(spark, data_dir), ["keywords"]).select(tag_set(keyword_tags()).alias("tags"))


def top_keyword_tags(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k keyword tags on the most records, ties at the cut included."""
    counts = (_keyword_sets(spark, data_dir).select(F.explode("tags").alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("records")))
    return top_k_with_ties(counts, "records", k).select("tag", "records", "rank")


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags on about 1% of records or more, counted with a bounded error."""
    return S.approx_top_items(_keyword_sets(spark, data_dir), "tags").withColumnRenamed("tags", "tag")


def approx_distinct_devices_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: estimated distinct devices (main ids), from HLL sketches."""
    recs = log_records(_log(spark, data_dir), (*DIMS, *I.ID_COLUMNS))
    return S.approx_distinct(recs.select(*DIMS, I.main_id().alias("device")), DIMS, "device", "devices")


def approx_distinct_cells_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counts ignore repeated deliveries, so the raw rows serve as they are.
    """Per region and city: estimated distinct geohash cells visited, from HLL sketches."""
    rows = with_geohash(_log(spark, data_dir).select(*DIMS, "longitude", "latitude"), column="cell")
    return S.approx_distinct(rows, DIMS, "cell", "cells")


def approx_winprice_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: approximate median, 90th and 99th percentile winning prices of won auctions."""
    recs = log_records(_log(spark, data_dir), ["region", "iswin", "winprice"])
    won = recs.where((F.col("iswin") == 1) & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    return S.approx_quantiles(won, ["region"], "winprice", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_audience_size_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored tag: estimated number of profiles listing it, from HLL sketches."""
    profiles = require_table(spark, data_dir, "profile_history")
    pairs = profiles.select("main_id", F.explode(F.array_distinct(F.col("tags.tag"))).alias("tag"))
    return S.approx_distinct(pairs.where(F.col("tag").isNotNull()), ["tag"], "main_id", "profiles")


def keyword_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records carrying each keyword tag per UTC event day, to follow interests over time."""
    from audience_engine.functions.dates import utc_day
    recs = log_records(_log(spark, data_dir), ["ts", "keywords"])
    tags = recs.select(utc_day("ts").alias("day"), F.explode(tag_set(keyword_tags())).alias("tag"))
    return tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("records"))


# Tag kinds by prefix: slot type, channel, province, city, gender, age,
# keyword, and the single-letter business-area prefix last.  Slot types and
# ages are numbers, so ADorbra is the area Dorbra.
TAG_KIND_PATTERN = r"^(AD(?=\d)|CH|PN|CN|GD|AG(?=\d|$)|KW|A)"


def tag_kind_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated profiles holding at least one tag of each kind (e.g. any keyword).

    Per-tag HLL sketches are built once and merged per kind with
    ``hll_union_agg``: the same stored sketches answer the reach of any set
    of tags without rescanning profiles.
    """
    profiles = require_table(spark, data_dir, "profile_history")
    pairs = (profiles.select("main_id", F.explode(F.array_distinct(F.col("tags.tag"))).alias("tag"))
                     .where(F.col("tag").isNotNull()))
    sketches = S.distinct_sketches(pairs, ["tag"], "main_id")
    kinds = sketches.withColumn("kind", F.regexp_extract("tag", TAG_KIND_PATTERN, 1)).where(F.col("kind") != "")
    return (kinds.groupBy("kind")
                 .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("profiles")))
