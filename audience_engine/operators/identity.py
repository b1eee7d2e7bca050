"""Identity resolution: device ids seen together on a record are one person.

Records, id sets and stored profiles are *units* that hold ids.  Each unit has
a number, and each id stands for the first unit that holds it, so ids travel
once and the graph only links numbers: a device that sends millions of records
adds no link of its own.  Components come from
:func:`graph.connected_components`.  Where a component needs a name, it is its
smallest id value.

Placeholder ids (an all-zero advertising id, a fixed MAC) are in very many
units, so lookups split heavy keys off to a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.operators.graph import connected_components
from audience_engine.operators.ranking import top_k_with_ties
from audience_engine.operators.skew import heavy_keys, lookup_join, with_smallest


def id_set(ignore: Sequence[str] = ()) -> Column:
    """Sorted distinct usable id values of a record (kinds dropped)."""
    return F.array_sort(F.array_distinct(F.transform(I.id_pairs(ignore=ignore), lambda p: p["value"])))


def best_id(ids: str) -> Column:
    """(r, value, kind) of smallest kind rank and value among (kind, value) pairs."""
    return F.array_min(F.transform(ids, lambda p: F.struct(I.kind_rank(p["kind"]).alias("r"), p["value"].alias("value"),
                                                           p["kind"].alias("kind"))))


def record_id_sets(records: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """(log_id, id_set) for records with at least one usable id."""
    return (records.select("log_id", id_set(ignore).alias("id_set"))
                   .where(F.size("id_set") > 0))


def id_set_counts(sets: DataFrame) -> DataFrame:
    """Distinct id sets with the number of records carrying each."""
    return sets.groupBy("id_set").agg(F.count(F.lit(1)).alias("records"))


def distinct_ids(records: DataFrame) -> DataFrame:
    """The id columns of the records, each combination once: all that tells who belongs together."""
    return records.select(*I.ID_COLUMNS).distinct()


def identity_vertices(records: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct main ids of the records."""
    return records.select(I.main_id(ignore=ignore).alias("id")).where(F.col("id").isNotNull()).distinct()


def set_pairs(set_counts: DataFrame) -> DataFrame:
    """Every unordered pair of ids within each id set, src < dst, with record counts.

    A set holds at most one value per id column, so it yields at most 66 pairs.
    """
    pairs = F.flatten(F.transform(
        F.col("id_set"),
        lambda x, i: F.transform(F.slice(F.col("id_set"), i + 2, F.size("id_set")),
                                 lambda y: F.struct(x.alias("src"), y.alias("dst")))))
    return (set_counts.select(F.explode(pairs).alias("p"), "records")
                      .groupBy(F.col("p.src").alias("src"), F.col("p.dst").alias("dst"))
                      .agg(F.sum("records").alias("records")))


def star_edges(set_counts: DataFrame) -> DataFrame:
    """Each set's ids linked to its smallest id: same components, at most 11 edges a set."""
    return set_counts.select(F.col("id_set")[0].alias("dst"),
                             F.explode(F.slice("id_set", 2, F.size("id_set"))).alias("src"))


def numbered(units: DataFrame) -> DataFrame:
    """The units with a number each, ``unit``; stored, so that it never changes."""
    return units.withColumn("unit", F.monotonically_increasing_id()).checkpoint()


def _first_holders(members: DataFrame, **values: Column) -> DataFrame:
    """(unit, id) rows with the first unit that holds the id, and the smallest of each of ``values`` for the id."""
    return with_smallest(members, "id", first=F.col("unit"), **values)


def _people(held: DataFrame) -> DataFrame:
    """(unit, person) for rows (unit, first): units that share ids, directly or through others, are one person."""
    units = (held.groupBy("unit").agg(F.min("first").alias("rep"), F.collect_set("first").alias("all"))
                 .checkpoint())
    links = units.select(F.explode("all").alias("src"), F.col("rep").alias("dst")).where("src != dst").distinct()
    linked = connected_components(links).select(F.col("id").alias("rep"), F.col("component").alias("linked")).checkpoint()
    units = units.select("unit", "rep")
    return (lookup_join(units, linked, "rep", "left", heavy_keys(units, "rep"))
            .select("unit", F.coalesce("linked", "rep").alias("person")).checkpoint())


def unit_people(units: DataFrame, values: str = "ids.value") -> DataFrame:
    """(unit, person) for numbered units with their id ``values``; a person is a number."""
    members = units.select("unit", F.explode(F.array_distinct(values)).alias("id"))
    return _people(_first_holders(members).select("unit", "first"))


def people_of(members: DataFrame, **values: Column) -> tuple[DataFrame, DataFrame]:
    """The persons behind (unit, id) rows, a person being a number: by id, and by unit.

    (id, person, ...) has the smallest of each of ``values`` for every id;
    (unit, person) has a row for every unit.
    """
    held = _first_holders(members, **values).checkpoint()
    people = _people(held.select("unit", "first"))
    return held.where("unit = first").join(people, "unit").select("id", "person", *values), people


def id_components(sets: DataFrame) -> DataFrame:
    """(id, component) for every id value of the sets."""
    members = numbered(sets.select("id_set")).select("unit", F.explode("id_set").alias("id"))
    return with_smallest(people_of(members)[0], "person", component=F.col("id")).select("id", "component")


def id_names(records: DataFrame) -> DataFrame:
    """(id, mainId) for every id of the records: the person's id of smallest (kind rank, value).

    Records that carry the same ids count once, so repeated deliveries do no harm.
    """
    units = numbered(distinct_ids(records).select(I.id_pairs().alias("ids")).where(F.size("ids") > 0))
    # An id may stand in several columns of a record.
    members = (units.select("unit", F.explode("ids").alias("p"))
                    .select("unit", F.col("p.value").alias("id"), I.kind_rank(F.col("p.kind")).alias("r")))
    ids = people_of(members, rank=F.col("r"))[0].distinct()
    return with_smallest(ids, "person", o=F.struct("rank", "id")).select("id", F.col("o.id").alias("mainId"))


def _by_representative(df: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``component`` to rows keyed by ``rep`` (a set's smallest id)."""
    lookup = labels.select(F.col("id").alias("rep"), "component")
    return lookup_join(df, lookup, "rep", how, heavy_keys(df, "rep"))


def set_components(set_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """(id_set, records, component) for every distinct id set."""
    with_rep = set_counts.withColumn("rep", F.col("id_set")[0])
    return _by_representative(with_rep, labels).drop("rep")


def id_occurrences(records: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct (kind, value) occurrences of usable ids."""
    return (records.select(F.explode(I.id_pairs(ignore=ignore)).alias("p"))
                   .select(F.col("p.kind").alias("kind"), F.col("p.value").alias("value"))
                   .distinct())


def component_names(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """(component, mainId, main_kind): the occurrence of smallest (kind rank, value).

    Occurrences are distinct (kind, value) pairs, at most one per id column
    for a value, so joining them to labels by value is not skewed.
    """
    ranked = occurrences.select(F.struct(I.kind_rank(F.col("kind")).alias("r"), F.col("value"),
                                          F.col("kind")).alias("o"), F.col("value").alias("id"))
    best = ranked.join(labels, "id").groupBy("component").agg(F.min("o").alias("o"))
    return best.select("component", F.col("o.value").alias("mainId"), F.col("o.kind").alias("main_kind"))


def device_to_person(labels: DataFrame, names: DataFrame) -> DataFrame:
    """(id, mainId) for every id; large components split off to a broadcast join."""
    heavy = heavy_keys(labels, "component")
    return lookup_join(labels, names.select("component", "mainId"), "component", "inner", heavy).select("id", "mainId")


def component_sizes(set_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """(component, ids, records) per person."""
    ids = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    recs = set_components(set_counts, labels).groupBy("component").agg(F.sum("records").alias("records"))
    return ids.join(recs, "component", "left").select(
        "component", "ids", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))


def hot_identifiers(set_counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` ids on the most records (ties included), with their partner counts."""
    records = (set_counts.select(F.explode("id_set").alias("id"), "records")
                         .groupBy("id").agg(F.sum("records").alias("records")))
    top = top_k_with_ties(records, "records", k).checkpoint()
    # Only sets that hold a top id are paired, and only with that id.
    partners = (set_counts.select("id_set", F.explode("id_set").alias("id")).join(top.select("id"), "id")
                          .select("id", F.explode("id_set").alias("partner")).where("id != partner").distinct()
                          .groupBy("id").agg(F.count(F.lit(1)).alias("partners")))
    return (top.join(partners, "id", "left")
               .select("id", "records", F.coalesce(F.col("partners"), F.lit(0)).cast("long").alias("partners"),
                       "rank"))


def split_sets(sets: DataFrame, listed: DataFrame) -> DataFrame:
    """(id_set, listed, others): each distinct id set in two parts, by a table ``listed`` of ids."""
    each = sets.select("id_set", F.explode("id_set").alias("id"))
    marked = lookup_join(each, listed.select("id", F.lit(True).alias("hit")), "id", "left", heavy_keys(each, "id"))
    return marked.groupBy("id_set").agg(F.collect_list(F.when(F.col("hit"), F.col("id"))).alias("listed"),
                                        F.array_sort(F.collect_list(F.when(F.col("hit").isNull(), F.col("id")))).alias("others"))


def hub_ids(sets: DataFrame, limit: int = 10) -> DataFrame:
    """(id): ids that tie together more than ``limit`` groups of people who have nothing else in common.

    ``sets`` are distinct id sets.  An id seen with more than ``limit`` other
    ids is suspect.  Without all suspects, records fall into groups; a suspect
    whose records lie in more than ``limit`` of them is a hub.  An owner of
    many devices stays one person, as these are linked by other ids too.
    """
    pairs = sets.select(F.explode("id_set").alias("id"), "id_set").select("id", F.explode("id_set").alias("other"))
    partners = pairs.where("id != other").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    # Stored, as pairs of ids are the largest table here and suspects are looked at twice.
    suspects = partners.where(F.col("partners") > limit).select("id").checkpoint()
    parts = split_sets(sets, suspects).where("size(listed) > 0 OR size(others) > 0").checkpoint()
    clean = parts.where(F.size("others") > 0).select(F.col("others").alias("id_set"), "listed")
    labels = id_components(clean.select("id_set").distinct()).checkpoint()
    shared = clean.select(F.col("id_set")[0].alias("rep"), F.explode("listed").alias("hub")).distinct()
    groups = _by_representative(shared, labels).select("hub", "component").distinct()
    return (groups.groupBy(F.col("hub").alias("id")).agg(F.count(F.lit(1)).alias("groups"))
                  .where(F.col("groups") > limit).select("id"))


def without_listed_ids(records: DataFrame, listed: DataFrame) -> DataFrame:
    """The records with NULL in place of every id that the table ``listed`` holds, so that it links nobody."""
    each = records.select("log_id", F.explode(I.id_pairs()).alias("p")).select("log_id", "p.kind", F.col("p.value").alias("id"))
    hits = lookup_join(each, listed.select("id").distinct(), "id", "inner", heavy_keys(each, "id"))
    marked = records.join(hits.groupBy("log_id").agg(F.collect_set("kind").alias("_listed")), "log_id", "left")
    kept = {c: F.when(~F.coalesce(F.array_contains("_listed", c), F.lit(False)), F.col(c)) for c in I.ID_COLUMNS}
    return marked.withColumns(kept).select(*records.columns)
