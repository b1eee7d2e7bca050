"""Ads and people: reach, interests of places, and how stored profiles respond.

People are counted, not devices: records that share an id are one person (see
:mod:`identity`).  Hidden ids must be removed from the records first
(:func:`functions.ids.without_hidden_ids`), as they would link strangers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.functions.text import split_tokens
from audience_engine.operators import identity as ID
from audience_engine.operators.geo import CELL, assign_geo_cells
from audience_engine.operators.skew import heavy_keys, lookup_join


def is_show() -> Column:
    return F.coalesce((F.col("requestmode") == 2) & (F.col("iseffective") == 1), F.lit(False))


def is_click() -> Column:
    return F.coalesce((F.col("requestmode") == 3) & (F.col("iseffective") == 1), F.lit(False))


def id_persons(records: DataFrame) -> DataFrame:
    """(id, component) for every id of the records, checkpointed."""
    counts = ID.id_set_counts(ID.record_id_sets(records)).checkpoint()
    return ID.id_components(counts).checkpoint()


def with_person(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add the ``component`` of rows keyed by ``rep``, an id of theirs; NULL without one."""
    return lookup_join(rows, persons.select(F.col("id").alias("rep"), "component"), "rep", "left", heavy_keys(rows, "rep"))


def campaign_reach(records: DataFrame) -> DataFrame:
    """(adorderid, shows, clicks, people, clickers, frequency) per ad order with a show.

    Records are counted per order and id first, so the join with persons
    carries no single records.  ``frequency`` is the number of shows per
    person reached, of shows that have an id.
    """
    ads = records.where((F.col("adorderid") != 0) & (is_show() | is_click()))
    per_id = ads.groupBy("adorderid", F.get(ID.id_set(), F.lit(0)).alias("rep")).agg(
        F.count_if(is_show()).alias("shows"), F.count_if(is_click()).alias("clicks"))
    per_person = (with_person(per_id, id_persons(records)).groupBy("adorderid", "component")
                  .agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks")))
    known = F.col("component").isNotNull()
    return (per_person.groupBy("adorderid")
                      .agg(F.sum(F.when(known, F.col("shows"))).alias("known_shows"), F.sum("shows").alias("shows"),
                           F.sum("clicks").alias("clicks"), F.count_if(known & (F.col("shows") > 0)).alias("people"),
                           F.count_if(known & (F.col("clicks") > 0)).alias("clickers"))
                      .where("shows > 0")
                      .select("adorderid", "shows", "clicks", "people", "clickers",
                              F.try_divide("known_shows", "people").cast("double").alias("frequency")))


def area_interests(records: DataFrame, area_dict: DataFrame) -> DataFrame:
    """(area, interest, people, index) for each business area and keyword that a person has both of.

    ``index`` is the interest's share among the area's visitors over its share
    among all persons.
    """
    rows = ID.numbered(assign_geo_cells(records).select(I.id_pairs().alias("ids"), CELL, "keywords").where(F.size("ids") > 0))
    persons = ID.unit_people(rows)

    def of_person(column: str) -> DataFrame:
        seen = rows.select("unit", column).where(F.col(column).isNotNull())
        return seen.join(persons, "unit").select("person", column).distinct()

    areas = area_dict.select(F.col("geo_hash").alias(CELL), "area").where("area != ''")
    visits = (lookup_join(of_person(CELL), areas, CELL, "inner")
              .select("person", F.explode(split_tokens(F.col("area"))).alias("area")).distinct().checkpoint())
    interests = of_person("keywords").select(
        "person", F.explode(split_tokens(F.col("keywords"))).alias("interest")).distinct().checkpoint()
    everyone = persons.agg(F.count_distinct("person").alias("everyone"))
    return (visits.join(interests, "person").groupBy("area", "interest").agg(F.count(F.lit(1)).alias("people"))
                  .join(visits.groupBy("area").agg(F.count(F.lit(1)).alias("visitors")), "area")
                  .join(interests.groupBy("interest").agg(F.count(F.lit(1)).alias("interested")), "interest")
                  .crossJoin(F.broadcast(everyone))
                  .select("area", "interest", "people", ((F.col("people") / F.col("visitors"))
                                                         / (F.col("interested") / F.col("everyone"))).alias("index")))


def profile_ids(profiles: DataFrame) -> DataFrame:
    """(main_id, id): each id value that a stored profile lists."""
    return profiles.select("main_id", F.explode("ids.value").alias("id")).distinct()


def tag_response(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """(tag, shows, clicks, click_rate, lift) for each stored tag of people who saw ads.

    A record counts once for each tag that any profile with one of its ids
    lists.  ``lift`` compares the click rate with that of all records that
    reach a profile.
    """
    ads = records.where(is_show() | is_click()).withColumn("id_set", ID.id_set()).where(F.size("id_set") > 0)
    sets = (ads.groupBy("id_set").agg(F.count_if(is_show()).alias("shows"), F.count_if(is_click()).alias("clicks"))
               .withColumn("set", F.monotonically_increasing_id()).checkpoint())
    reached = (sets.select("set", F.explode("id_set").alias("id")).join(profile_ids(profiles), "id")
                   .select("set", "main_id").distinct().checkpoint())
    tags = profiles.select("main_id", F.explode(F.array_distinct("tags.tag")).alias("tag")).where("tag IS NOT NULL")
    counts = sets.drop("id_set")
    totals = (F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))
    overall = reached.select("set").distinct().join(counts, "set").agg(*totals).select(
        F.try_divide("clicks", "shows").alias("overall"))
    return (reached.join(tags, "main_id").select("set", "tag").distinct().join(counts, "set")
                   .groupBy("tag").agg(*totals).where("shows > 0").withColumn("click_rate", F.col("clicks") / F.col("shows"))
                   .crossJoin(F.broadcast(overall))
                   .select("tag", "shows", "clicks", "click_rate", F.try_divide("click_rate", "overall").alias("lift")))


def lookalikes(records: DataFrame, profiles: DataFrame, orders: Sequence[int] | None = None) -> DataFrame:
    """(main_id, score) for each stored profile that has no click on the ads of ``orders`` (all unless given).

    ``score`` is the cosine between the profile's tag weights and the sum of
    those of the profiles with a click, each at length 1.
    """
    clicks = records.where(is_click())
    if orders is not None:
        clicks = clicks.where(F.col("adorderid").isin(list(orders)))
    clicked = clicks.select(F.explode(ID.id_set()).alias("id")).distinct()
    seeds = profile_ids(profiles).join(clicked, "id", "left_semi").select("main_id").distinct().checkpoint()
    weights = (profiles.select("main_id", F.inline("tags")).where("tag IS NOT NULL").groupBy("main_id", "tag")
                       .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("weight")))
    lengths = weights.groupBy("main_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")).where("length > 0")
    scaled = weights.join(lengths, "main_id").select("main_id", "tag", (F.col("weight") / F.col("length")).alias("part")).checkpoint()
    audience = scaled.join(seeds, "main_id", "left_semi").groupBy("tag").agg(F.sum("part").alias("whole")).checkpoint()
    size = audience.agg(F.sqrt(F.sum(F.col("whole") ** 2)).alias("size"))
    likeness = scaled.join(audience, "tag").groupBy("main_id").agg(F.sum(F.col("part") * F.col("whole")).alias("dot"))
    return (profiles.select("main_id").join(seeds, "main_id", "left_anti").join(likeness, "main_id", "left")
                    .crossJoin(F.broadcast(size))
                    .select("main_id", F.coalesce(F.try_divide("dot", "size"), F.lit(0.0)).alias("score")))
