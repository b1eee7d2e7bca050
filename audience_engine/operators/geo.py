"""Geographic enrichment: geohash cells and the business-area dictionary.

The dictionary maps an 8-character geohash cell to the comma-joined business
areas near it.  It is built from stored reverse-geocoder responses: each cell
is resolved once, at its smallest (longitude, latitude) point, never once per
log row.  An area of "" means resolved with nothing nearby; NULL means the
lookup failed and a later refresh should retry the cell.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.areas import business_areas
from audience_engine.functions.geohash import cell_center, with_geohash
from audience_engine.operators.skew import heavy_keys, lookup_join
from audience_engine.sources.tables import KeyedTable

CELL = "geoHash"
# A dictionary up to this size goes to every executor, as whole log records are much more to shuffle.
DICTIONARY_BROADCAST_BYTES = 64 * 1024 * 1024


def assign_geo_cells(records: DataFrame, precision: int = 8, longitude: str = "longitude",
                     latitude: str = "latitude", column: str = CELL) -> DataFrame:
    """Add the geohash cell of each row (NULL for NULL, NaN or out-of-range points)."""
    return with_geohash(records, longitude, latitude, column, precision)


def extract_business_areas(responses: DataFrame) -> DataFrame:
    """One row per response with its comma-joined business areas ("" on failure)."""
    return responses.select("geo_hash", "fetched_at", "http_status", business_areas("body").alias("area"))


def cell_lookup_points(cells: DataFrame) -> DataFrame:
    """One row per non-NULL cell with its smallest (longitude, latitude) point."""
    point = F.min(F.struct(F.col("longitude"), F.col("latitude"))).alias("p")
    return (cells.where(F.col(CELL).isNotNull())
                 .groupBy(CELL).agg(point)
                 .select(CELL, F.col("p.longitude").alias("longitude"), F.col("p.latitude").alias("latitude")))


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per cell, the response to use and whether any call succeeded.

    The chosen row is the latest successful one (status 200 with a body),
    else the latest of all; equal times are decided by the greater body.
    One aggregation with a partial step per task, so a cell with many
    retries costs no more than any other.
    """
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    ranked = F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), F.col("fetched_at"), F.col("body"),
                      business_areas("body").alias("area"))
    return (responses.groupBy(F.col("geo_hash").alias(CELL))
                     .agg(F.max(ranked).alias("best"))
                     .select(CELL, F.col("best.ok").alias("succeeded"), F.col("best.area").alias("area")))


def resolve_cells(cells: DataFrame, responses: DataFrame, keep_failures: bool = False) -> DataFrame:
    """Business areas for distinct cells from their stored responses.

    A cell without responses gets "".  With ``keep_failures`` a cell without
    any successful response gets NULL instead, so a refresh retries it.
    """
    chosen = chosen_responses(responses)
    joined = cells.select(CELL).join(chosen, CELL, "left")
    if keep_failures:
        area = F.when(F.coalesce(F.col("succeeded"), F.lit(False)), F.coalesce(F.col("area"), F.lit("")))
    else:
        area = F.coalesce(F.col("area"), F.lit(""))
    return joined.select(CELL, area.alias("area"))


def call_resolver(points: DataFrame, resolver: Callable[[float, float], str | None],
                  http_status_ok: int = 200) -> DataFrame:
    """Run a caller's reverse-geocoder over cells, one call per cell, as a response table.

    ``points`` holds (geoHash, longitude, latitude), one row per cell (see
    :func:`find_unresolved_cells`).  ``resolver(lon, lat)`` returns the JSON
    body or ``None`` on failure.  Calls run inside tasks, batch by batch via
    Arrow; the result should be written once (a task retry repeats its calls)
    and then treated like stored responses.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [resolver(lon, lat) for lon, lat in zip(batch["longitude"], batch["latitude"])]
            yield pd.DataFrame({
                "geo_hash": batch[CELL], "req_lon": batch["longitude"], "req_lat": batch["latitude"],
                "fetched_at": pd.Timestamp.now(tz="UTC"),
                "http_status": [http_status_ok if b is not None else 0 for b in bodies],
                "body": bodies,
            })

    schema = ("geo_hash string, req_lon double, req_lat double, fetched_at timestamp, "
              "http_status int, body string")
    return points.select(CELL, "longitude", "latitude").mapInPandas(call, schema)


def log_cells(records: DataFrame, precision: int = 8) -> DataFrame:
    """Distinct non-NULL cells the log visits, with their lookup points."""
    with_cells = assign_geo_cells(records.select("longitude", "latitude"), precision)
    return cell_lookup_points(with_cells)


def build_area_dictionary(records: DataFrame, responses: DataFrame, keep_failures: bool = False,
                          precision: int = 8) -> DataFrame:
    """Resolve every cell the log visits: (geoHash, area), one row per cell."""
    return resolve_cells(log_cells(records, precision), responses, keep_failures)


def resolved_dictionary(area_dict: DataFrame) -> DataFrame:
    """Dictionary rows that answer a lookup ("" included; NULL means failed)."""
    return area_dict.where(F.col("area").isNotNull()).select(F.col("geo_hash").alias(CELL))


def find_unresolved_cells(records: DataFrame, area_dict: DataFrame, precision: int = 8) -> DataFrame:
    """Log cells the dictionary lacks or holds as failed, with the point to look up."""
    return log_cells(records, precision).join(resolved_dictionary(area_dict), CELL, "left_anti")


def refresh_area_dictionary(records: DataFrame, area_dict: DataFrame, responses: DataFrame,
                            precision: int = 8) -> tuple[DataFrame, DataFrame]:
    """Resolve only missing or failed cells.

    Returns ``(resolved, merged)``: the newly resolved rows, and the whole
    dictionary after upserting them (resolved rows of the old dictionary stay
    unchanged, "" included).
    """
    todo = find_unresolved_cells(records, area_dict, precision)
    resolved = resolve_cells(todo, responses)
    old = area_dict.select(F.col("geo_hash").alias(CELL), "area")
    merged = old.join(resolved.select(CELL), CELL, "left_anti").unionByName(resolved)
    return resolved, merged


def upsert_rows(stored: DataFrame, rows: DataFrame, key: str = CELL) -> DataFrame:
    """Stored rows whose key has no new row, plus all new rows."""
    return stored.join(rows.select(key), key, "left_anti").unionByName(rows.select(*stored.columns))


def attach_business_areas(records: DataFrame, area_dict: DataFrame, precision: int = 8,
                          split_heavy_cells: bool = True) -> DataFrame:
    """Add ``geoHash`` and the dictionary's ``area`` to every row, keeping unmatched rows.

    Popular spots make a few cells very frequent; with ``split_heavy_cells``
    their rows join map-side against a broadcast of their dictionary rows.
    """
    with_cells = assign_geo_cells(records, precision)
    lookup = area_dict.select(F.col("geo_hash").alias(CELL), "area")
    heavy = heavy_keys(with_cells, CELL) if split_heavy_cells else None
    return lookup_join(with_cells, lookup, CELL, "left", heavy, DICTIONARY_BROADCAST_BYTES)


def area_match_rate(records: DataFrame, area_dict: DataFrame, dims=("region", "city"),
                    precision: int = 8) -> DataFrame:
    """Per group: records, records with a cell, records whose cell has a non-empty area."""
    attached = attach_business_areas(records, area_dict, precision)
    has_area = F.col("area").isNotNull() & (F.col("area") != "")
    return (attached.groupBy(*dims)
                    .agg(F.count(F.lit(1)).alias("records"),
                         F.count(F.col(CELL)).alias("with_cell"),
                         F.count_if(has_area).alias("with_area"))
                    .withColumn("match_rate", (F.col("with_area") / F.col("records")).cast("double")))


def failed_lookup_cells(records: DataFrame, area_dict: DataFrame, responses: DataFrame,
                        precision: int = 8) -> DataFrame:
    """The retry queue: unresolved log cells whose latest call failed or that have none.

    ``last_status`` is the latest call's status (NULL when there is none) and
    ``attempts`` the number of calls made for the cell.
    """
    todo = find_unresolved_cells(records, area_dict, precision).select(CELL)
    latest = (responses.groupBy(F.col("geo_hash").alias(CELL))
                       .agg(F.max(F.struct("fetched_at", "http_status", "body")).alias("last"),
                            F.count(F.lit(1)).alias("attempts")))
    joined = todo.join(latest, CELL, "left")
    failed = (F.col("last").isNull() | (F.col("last.http_status") != 200)
              | F.col("last.http_status").isNull() | F.col("last.body").isNull())
    return joined.where(failed).select(
        CELL, F.col("last.http_status").alias("last_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))


# -- points near a known cell ---------------------------------------------------

EARTH_RADIUS = 6_371_000.0


def distance_metres(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    north, east = (F.sin(F.radians(b - a) / 2) for a, b in ((lat1, lat2), (lon1, lon2)))
    part = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _band(lat: Column, height: float) -> Column:
    return F.floor((lat + 90.0) / height).cast("int")


def _tiles(band: Column, height: float, metres: float) -> Column:
    """Into how many tiles a band of latitude is cut, each at least ``metres`` wide as seen from its neighbours."""
    edge = F.greatest(F.abs(band * height - 90.0 - height), F.abs(band * height - 90.0 + 2 * height))
    reach = F.lit(math.sin(metres / 2 / EARTH_RADIUS)) / F.cos(F.radians(F.least(edge, F.lit(90.0))))
    width = F.degrees(2 * F.asin(F.least(reach, F.lit(1.0))))
    return F.when(edge >= 90, 1).otherwise(F.greatest(F.floor(360.0 / width), F.lit(1))).cast("int")


def nearest_cells(points: DataFrame, cells: DataFrame, metres: float) -> DataFrame:
    """(longitude, latitude, nearest): for each point, the closest cell at most ``metres`` away, if there is one.

    The earth is cut into tiles of at least that width, so only cells of a
    point's own and neighbouring tiles are measured.  ``points`` are distinct
    (longitude, latitude), ``cells`` distinct (geoHash, area); ``nearest`` is a
    struct of distance, geoHash and area, ties by smallest geoHash.
    """
    # A little higher than needed, against rounding.
    height = math.degrees(metres / EARTH_RADIUS) * 1.001
    lon, lat = cell_center(F.col(CELL))
    tile = F.least(F.floor((F.col("lon") + 180.0) / 360.0 * F.col("tiles")), F.col("tiles") - 1).cast("int")
    placed = (cells.select(CELL, "area", lon.alias("lon"), lat.alias("lat")).withColumn("band", _band(F.col("lat"), height))
                   .withColumn("tiles", _tiles(F.col("band"), height, metres * 1.001)).withColumn("tile", tile).drop("tiles"))
    around = F.explode(F.array(*[_band(F.col("latitude"), height) + k for k in (-1, 0, 1)]))
    asked = (points.select("longitude", "latitude", around.alias("band"))
                   .withColumn("tiles", _tiles(F.col("band"), height, metres * 1.001)).withColumn("lon", F.col("longitude"))
                   .withColumn("own", tile))
    beside = F.array_distinct(F.array(*[F.pmod(F.col("own") + k, "tiles") for k in (-1, 0, 1)]))
    asked = asked.select("longitude", "latitude", "band", F.explode(beside).alias("tile"))
    away = distance_metres(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
    return (asked.join(placed, ["band", "tile"]).withColumn("distance", away).where(F.col("distance") <= metres)
                 .groupBy("longitude", "latitude").agg(F.min(F.struct("distance", CELL, "area")).alias("nearest")))


def nearest_business_areas(records: DataFrame, area_dict: DataFrame, metres: float = 1000.0) -> DataFrame:
    """(log_id, geoHash, area, distance): each record's own cell if it is resolved, else the nearest resolved one.

    ``distance`` is measured from the record's point to the cell's middle.
    Popular spots are looked up once.
    """
    cells = area_dict.where("area IS NOT NULL").select(F.col("geo_hash").alias(CELL), "area")
    point = F.struct("longitude", "latitude").alias("point")
    placed = assign_geo_cells(records.select("log_id", "longitude", "latitude"))
    distinct = placed.where(F.col(CELL).isNotNull()).select("longitude", "latitude", CELL).distinct().checkpoint()
    own = distinct.join(cells, CELL)
    away = distance_metres(F.col("longitude"), F.col("latitude"), *cell_center(F.col(CELL)))
    known = own.select(point, F.struct(away.alias("distance"), CELL, "area").alias("nearest"))
    rest = nearest_cells(distinct.join(cells, CELL, "left_anti").select("longitude", "latitude"), cells, metres)
    found = known.unionByName(rest.select(point, "nearest")).checkpoint()
    each = placed.select("log_id", F.when(F.col(CELL).isNotNull(), F.struct("longitude", "latitude")).alias("point"))
    return lookup_join(each, found, "point", "left", heavy_keys(each, "point")).select("log_id", f"nearest.{CELL}", "nearest.area", "nearest.distance")


# -- an unreliable geocoder -------------------------------------------------------

# Takes waiting cells (geoHash, longitude, latitude, calls) and returns (geoHash, http_status, body) for those it called.
Geocoder = Callable[[DataFrame], DataFrame]


def stored_geocoder(responses: DataFrame) -> Geocoder:
    """Plays back stored responses: a cell's n-th call gets its n-th response by time."""
    order = Window.partitionBy("geo_hash").orderBy("fetched_at", "http_status", F.col("body").asc_nulls_first())
    numbered = responses.select(F.col("geo_hash").alias(CELL), (F.row_number().over(order) - 1).cast("long").alias("calls"), "http_status", "body")
    return lambda waiting: waiting.join(numbered, [CELL, "calls"]).select(CELL, "http_status", "body")


def live_geocoder(resolver: Callable[[float, float], str | None], at_once: int = 8, max_calls: int = 6,
                  wait_seconds: float = 1.0) -> Geocoder:
    """Calls ``resolver(longitude, latitude)``, at most ``at_once`` cells at the same time.

    A cell that failed before is called again after ``wait_seconds``, then
    after twice as long, and so on; after ``max_calls`` calls it is given up.
    ``resolver`` returns the JSON body or None; an exception counts as a failure.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, waited = [], 0.0
            for cell in batch.sort_values("calls").itertuples():
                # Cells of one batch wait together.
                due = wait_seconds * 2 ** (cell.calls - 1) if cell.calls else 0.0
                time.sleep(max(due - waited, 0.0))
                waited = max(due, waited)
                try:
                    body = resolver(cell.longitude, cell.latitude)
                except Exception:
                    body = None
                bodies.append((getattr(cell, CELL), 0 if body is None else 200, body))
            yield pd.DataFrame(bodies, columns=[CELL, "http_status", "body"])

    return lambda waiting: (waiting.where(F.col("calls") < max_calls).repartition(at_once)
                                   .mapInPandas(call, f"{CELL} string, http_status int, body string"))


def call_waiting_cells(queue: KeyedTable, geocoder: Geocoder) -> bool:
    """One call for each cell of the queue that still waits; False when none could be called.

    Answers are stored before the next round, so a restart repeats one round
    at most and never calls an answered cell.
    """
    rows = queue.read()
    waiting = rows.where("waits")
    answers = geocoder(waiting.select(CELL, "longitude", "latitude", "calls")).select(
        CELL, F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False)).alias("answered"),
        business_areas("body").alias("found")).checkpoint()
    if answers.isEmpty():
        return False
    called = waiting.join(answers, CELL).select(
        CELL, "longitude", "latitude", (F.col("calls") + 1).alias("calls"), F.when(F.col("answered"), F.col("found")).alias("area"),
        (~F.col("answered")).alias("waits"))
    queue.upsert(called)
    return True
