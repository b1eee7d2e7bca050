"""Tagging, identity and profile jobs over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions import ids as I
from audience_engine.operators import identity as ID
from audience_engine.operators import profiles as PR
from audience_engine.operators import tagging as TG
from audience_engine.session import work_dir
from audience_engine.sources.tables import KeyedTable, log_records, require_table

ID_ONLY = I.ID_COLUMNS
TAGGING = (*TG.TAG_COLUMNS, *I.ID_COLUMNS)


def _records(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return log_records(require_table(spark, data_dir, "adlog"), columns)


def _area(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_table(spark, data_dir, "area_dict")


def attribute_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: sorted slot-type, channel, province, city, gender and age tags."""
    return TG.attribute_tags(_records(spark, data_dir, TG.ATTRIBUTE_COLUMNS))


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: one sorted tag per distinct comma-separated keyword."""
    return TG.keyword_tags(_records(spark, data_dir, ["keywords"]))


def area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: one sorted tag per business area of its geohash cell."""
    return TG.area_tags(_records(spark, data_dir, ["longitude", "latitude"]), _area(spark, data_dir))


def collect_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: its usable (kind, value) device ids in priority order."""
    return TG.collect_ids(_records(spark, data_dir, ID_ONLY))


def pick_main_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: its first usable device id and that id's column."""
    return TG.pick_main_id(_records(spark, data_dir, ID_ONLY))


def tag_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: main id, usable ids and full tag set, the input of identity resolution."""
    return TG.tag_records(_records(spark, data_dir, TAGGING), _area(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct main ids of the log's records."""
    return ID.identity_vertices(_records(spark, data_dir, ID_ONLY))


def _set_counts(spark: SparkSession, data_dir: str, ignore=()) -> DataFrame:
    return ID.id_set_counts(ID.record_id_sets(_records(spark, data_dir, ID_ONLY), ignore))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of id values seen on one record (src < dst) with the number of records carrying both."""
    return ID.set_pairs(_set_counts(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id value with the smallest id of its component."""
    return ID.id_components(_set_counts(spark, data_dir).checkpoint(eager=True))


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and tag: the number of the person's records carrying the tag."""
    return PR.merge_tags(_records(spark, data_dir, TAGGING), _area(spark, data_dir))


def canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: the id of smallest (column priority, value) that names it, and its column."""
    recs = _records(spark, data_dir, ID_ONLY)
    counts = ID.id_set_counts(ID.record_id_sets(recs)).checkpoint(eager=True)
    labels = ID.id_components(counts).checkpoint(eager=True)
    return ID.component_names(ID.id_occurrences(recs), labels)


def device_to_profile_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id value with the name of the person it belongs to."""
    return ID.id_names(require_table(spark, data_dir, "adlog"))


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: how many distinct ids and records it joins."""
    counts = _set_counts(spark, data_dir).checkpoint(eager=True)
    labels = ID.id_components(counts).checkpoint(eager=True)
    return ID.component_sizes(counts, labels)


def hot_identifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 id values on the most records (ties included) with their partner counts: ignore-list candidates."""
    return ID.hot_identifiers(_set_counts(spark, data_dir).checkpoint(eager=True), 50)


def _store_profiles(spark: SparkSession, name: str, profiles: DataFrame) -> DataFrame:
    table = KeyedTable(spark, work_dir(spark, name), ["mainId"])
    table.replace(profiles)
    return table.read()


def build_profiles(spark: SparkSession, data_dir: str, hubs_path: str | None = None) -> DataFrame:
    """One stored profile per person, keyed by mainId.

    ``hubs_path`` names a table of ids to ignore, as ``people_without_hub_ids`` stores it.
    """
    records = _records(spark, data_dir, TAGGING)
    if hubs_path is not None:
        records = ID.without_listed_ids(records, KeyedTable(spark, hubs_path, ["id"]).read())
    profiles = PR.build_profiles(records, _area(spark, data_dir))
    return _store_profiles(spark, "profiles", profiles)


def build_profiles_ignoring_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles where placeholder ids (all-zero advertising id, fixed MAC) link nobody."""
    profiles = PR.build_profiles(_records(spark, data_dir, TAGGING), _area(spark, data_dir),
                                 ignore=I.PLACEHOLDER_IDS)
    return _store_profiles(spark, "profiles", profiles)


def people_without_hub_ids(spark: SparkSession, data_dir: str, hubs_path: str | None = None, limit: int = 10) -> DataFrame:
    """Every id value with its person, where ids shared by many strangers (hubs) link nobody.

    Hubs are found in the log itself (see ``operators.identity.hub_ids``) and
    stored as a table at ``hubs_path``, which ``build_profiles`` can take.
    """
    records = _records(spark, data_dir, ID_ONLY)
    sets = ID.record_id_sets(records).select("id_set").distinct().checkpoint()
    table = KeyedTable(spark, hubs_path or work_dir(spark, "hub_ids"), ["id"], check=True)
    table.replace(ID.hub_ids(sets, limit))
    hubs = table.read()
    rest = ID.split_sets(sets, hubs).where(F.size("others") > 0).select(F.col("others").alias("id_set")).distinct()
    labels = ID.id_components(rest).checkpoint()
    people = ID.device_to_person(labels, ID.component_names(ID.id_occurrences(records), labels))
    return people.select("id", F.lit(False).alias("hub"), "mainId").unionByName(
        hubs.select("id", F.lit(True).alias("hub"), F.lit(None).cast("string").alias("mainId")))
