"""Geo jobs: cells, the business-area dictionary and its use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators import geo as G
from audience_engine.session import checkpoint_dir, work_dir
from audience_engine.sources.tables import KeyedTable, log_records, read_table, require_table

GEO_COLUMNS = ("longitude", "latitude")


def _log(spark: SparkSession, data_dir: str, columns=GEO_COLUMNS) -> DataFrame:
    return log_records(require_table(spark, data_dir, "adlog"), columns)


def _raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    # Cells and lookup points do not depend on repeated deliveries, so the
    # cell jobs skip the de-duplicating shuffle and aggregate the rows directly.
    return require_table(spark, data_dir, "adlog").select(*GEO_COLUMNS)


def assign_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_id and its 8-character geohash cell."""
    return G.assign_geo_cells(_log(spark, data_dir)).select("log_id", G.CELL)


def extract_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business areas of every stored geocoder response: geo_hash, fetched_at, http_status, area ("" on failure)."""
    return G.extract_business_areas(require_table(spark, data_dir, "geo_responses"))


def find_unresolved_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log cells the dictionary lacks or holds as failed (NULL), each with its smallest point to look up."""
    return G.find_unresolved_cells(_raw_points(spark, data_dir), require_table(spark, data_dir, "area_dict"))


def attach_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's log_id, geohash cell and dictionary area (NULL when the cell is unknown)."""
    attached = G.attach_business_areas(_log(spark, data_dir), require_table(spark, data_dir, "area_dict"))
    return attached.select("log_id", G.CELL, "area")


def area_match_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and city: records, records with a cell, records whose cell has areas, and the share."""
    recs = _log(spark, data_dir, ("region", "city", *GEO_COLUMNS))
    return G.area_match_rate(recs, require_table(spark, data_dir, "area_dict"))


def failed_lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retry queue: unresolved log cells whose latest geocoder call failed or that were never called."""
    return G.failed_lookup_cells(_raw_points(spark, data_dir), require_table(spark, data_dir, "area_dict"),
                                 require_table(spark, data_dir, "geo_responses"))


def _store_dictionary(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    table = KeyedTable(spark, work_dir(spark, name), [G.CELL])
    table.replace(rows)
    return table.read()


def build_area_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build: resolve every log cell once and store the dictionary."""
    rows = G.build_area_dictionary(_raw_points(spark, data_dir), require_table(spark, data_dir, "geo_responses"))
    return _store_dictionary(spark, "area_dictionary", rows)


def build_area_dictionary_keep_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build that stores NULL for cells without a successful call."""
    rows = G.build_area_dictionary(_raw_points(spark, data_dir), require_table(spark, data_dir, "geo_responses"),
                                   keep_failures=True)
    return _store_dictionary(spark, "area_dictionary", rows)


def stored_dictionary(spark: SparkSession, data_dir: str, name: str) -> KeyedTable:
    """A keyed dictionary table whose first version is the given area_dict."""
    table = KeyedTable(spark, work_dir(spark, name), [G.CELL])
    area_dict = require_table(spark, data_dir, "area_dict")
    table.replace(area_dict.select(F.col("geo_hash").alias(G.CELL), "area"))
    return table


def run_refresh(spark: SparkSession, table: KeyedTable, log: DataFrame, responses: DataFrame) -> int:
    """Resolve the log's missing or failed cells and upsert them into ``table``."""
    current = table.read()
    area_dict = current.select(F.col(G.CELL).alias("geo_hash"), "area")
    resolved, _ = G.refresh_area_dictionary(log, area_dict, responses)
    return table.upsert(resolved)


def refresh_area_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental update of the stored dictionary; a second run changes nothing."""
    table = stored_dictionary(spark, data_dir, "area_dictionary")
    run_refresh(spark, table, _raw_points(spark, data_dir), require_table(spark, data_dir, "geo_responses"))
    return table.read()


def update_dictionary(spark: SparkSession, table: KeyedTable, log: DataFrame | None, responses: DataFrame) -> None:
    """Build the dictionary in full when ``table`` holds none, else resolve only missing and failed cells."""
    if log is None:
        return
    points = log.select(*GEO_COLUMNS)
    if table.current_version() is None:
        table.replace(G.build_area_dictionary(points, responses))
    else:
        run_refresh(spark, table, points, responses)


def update_area_dictionary(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The whole dictionary after one run of the job that both builds and refreshes it.

    ``table_path`` names the dictionary table, which a later run finds and
    updates; without one the run gets a table of its own.  A new table starts
    from the given area_dict where there is one.
    """
    table = KeyedTable(spark, table_path or work_dir(spark, "area_dictionary"), [G.CELL])
    given = read_table(spark, data_dir, "area_dict")
    if table.current_version() is None and given is not None:
        table.replace(given.select(F.col("geo_hash").alias(G.CELL), "area"))
    update_dictionary(spark, table, read_table(spark, data_dir, "adlog"), require_table(spark, data_dir, "geo_responses"))
    stored = table.read()
    return spark.createDataFrame([], f"{G.CELL} string, area string") if stored is None else stored


def upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert freshly resolved rows for every log cell into the stored dictionary."""
    table = stored_dictionary(spark, data_dir, "area_dictionary")
    fresh = G.build_area_dictionary(_raw_points(spark, data_dir), require_table(spark, data_dir, "geo_responses"))
    table.upsert(fresh)
    return table.read()


def nearest_business_areas(spark: SparkSession, data_dir: str, metres: float = 1000.0) -> DataFrame:
    """Every record's business areas: those of its own cell if resolved, else of the nearest resolved cell around."""
    checkpoint_dir(spark)
    return G.nearest_business_areas(_log(spark, data_dir), require_table(spark, data_dir, "area_dict"), metres)


def geocode_cells(spark: SparkSession, dictionary: KeyedTable, queue: KeyedTable, log: DataFrame, geocoder: G.Geocoder) -> None:
    """Call the geocoder for the log's unresolved cells until each is answered or given up; then update the dictionary.

    ``queue`` keeps each cell's calls and answer.  Cells that are in it keep
    their calls, so a run that was stopped goes on where it was.
    """
    known = dictionary.read()
    todo = G.find_unresolved_cells(log, known.select(F.col(G.CELL).alias("geo_hash"), "area"))
    new = todo.select(G.CELL, "longitude", "latitude", F.lit(0).cast("long").alias("calls"), F.lit(None).cast("string").alias("area"),
                      F.lit(True).alias("waits"))
    queued = queue.read()
    queue.upsert(new if queued is None else new.join(queued, G.CELL, "left_anti"))
    while G.call_waiting_cells(queue, geocoder):
        pass
    answered = queue.read().where("area IS NOT NULL").select(G.CELL, "area")
    dictionary.upsert(answered.join(known.where("area IS NOT NULL"), G.CELL, "left_anti"))


def geocode_with_retries(spark: SparkSession, data_dir: str, geocoder: G.Geocoder | None = None, queue_path: str | None = None,
                         dictionary_path: str | None = None) -> DataFrame:
    """Every cell that the dictionary couldn't answer, with the calls made for it and its business areas.

    The default geocoder plays back the stored responses.  ``queue_path`` and
    ``dictionary_path`` name the tables that a later run goes on with.
    """
    checkpoint_dir(spark)
    dictionary = KeyedTable(spark, dictionary_path or work_dir(spark, "area_dictionary"), [G.CELL], check=True)
    if dictionary.current_version() is None:
        dictionary.replace(require_table(spark, data_dir, "area_dict").select(F.col("geo_hash").alias(G.CELL), "area"))
    queue = KeyedTable(spark, queue_path or work_dir(spark, "geocoder_calls"), [G.CELL], check=True)
    geocode_cells(spark, dictionary, queue, _raw_points(spark, data_dir),
                  geocoder or G.stored_geocoder(require_table(spark, data_dir, "geo_responses")))
    return queue.read().select(G.CELL, "calls", "area")
