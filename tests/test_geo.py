"""Geohash cells, response parsing and the business-area dictionary jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from audience_engine.functions.areas import business_areas
from audience_engine.functions.geohash import GEOHASH_ALPHABET, geohash
from audience_engine.plans import geo as P
from tests.conftest import no_broadcast, rows_of

VECTORS = [
    (116.481488, 39.990464, "wx4gd851"),
    (116.303364, 39.97641, "wx4eqt3x"),
    (116.470293, 39.996171, "wx4gd354"),
    (10.40744, 57.64911, "u4pruydq"),
    (0.0, 0.0, "s0000000"),
    (180.0, 90.0, "zzzzzzzz"),
    (-180.0, -90.0, "00000000"),
]


def bisect_geohash(lon, lat, precision=8):
    """Textbook geohash by repeated halving, the brute-force check."""
    if lon is None or lat is None or lon != lon or lat != lat:
        return None
    if not (-180 <= lon <= 180 and -90 <= lat <= 90):
        return None
    ranges = [[-180.0, 180.0], [-90.0, 90.0]]
    bits = []
    for i in range(5 * precision):
        r = ranges[i % 2]
        v = lon if i % 2 == 0 else lat
        mid = (r[0] + r[1]) / 2
        if v >= mid:
            bits.append(1)
            r[0] = mid
        else:
            bits.append(0)
            r[1] = mid
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_vectors(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in VECTORS], "lon double, lat double")
    got = [r[0] for r in df.select(geohash("lon", "lat")).collect()]
    assert got == [h for _, _, h in VECTORS]


def test_geohash_invalid_points(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (999.0, 10.0), (10.0, -90.5), (-1e-20, 0.0)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r[0] for r in df.select(geohash("lon", "lat")).collect()]
    assert got == [bisect_geohash(a, b) for a, b in rows]
    assert got[:5] == [None] * 5


def test_geohash_matches_bisection_on_log_points(spark, odd_dir):
    pts = (spark.read.parquet(f"{odd_dir}/adlog.parquet").select("longitude", "latitude").distinct()
           .withColumn("h", geohash("longitude", "latitude")).collect())
    assert len(pts) > 100
    for r in pts:
        assert r["h"] == bisect_geohash(r["longitude"], r["latitude"]), r


BODIES = [
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"x"},{"name":"y"}]}}}', "x,y"),
    ('{"regeocode":{"addressComponent":{"businessAreas":[]}}}', ""),
    ('{"regeocode":{"addressComponent":{"businessAreas":[[]]}}}', ""),
    ('{"regeocode":{"addressComponent":{}}}', ""),
    ('{"status":"0"}', ""),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"x"', ""),
    ('{"regeocode":{"businessAreas":[{"name":"a"},{"name":"b"},{"name":"c"}]}}', ""),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"id":"1"},{"name":" B"}]},"x":[1,2]}}', " B"),
    (None, ""),
]


def test_business_areas_cases(spark):
    df = spark.createDataFrame([(b,) for b, _ in BODIES], "body string")
    got = [r[0] for r in df.select(business_areas("body")).collect()]
    assert got == [a for _, a in BODIES]


GEO_QUERIES = [
    "assign_geo_cells", "extract_business_areas", "find_unresolved_cells", "attach_business_areas",
    "area_match_rate_by_city", "failed_lookup_cells", "build_area_dictionary",
    "build_area_dictionary_keep_failures", "refresh_area_dictionary", "upsert_table",
]


def test_refresh_twice_changes_nothing(spark, sf_small):
    table = P.stored_dictionary(spark, sf_small, "dict-test")
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    responses = spark.read.parquet(f"{sf_small}/geo_responses.parquet")
    P.run_refresh(spark, table, log, responses)
    once = rows_of(table.read())
    P.run_refresh(spark, table, log, responses)
    assert rows_of(table.read()) == once


def test_half_then_rest_equals_full_build(spark, sf_small):
    """Building from half the log, then refreshing with all of it, equals one full build."""
    from audience_engine.operators import geo as G
    from audience_engine.sources.tables import KeyedTable
    from audience_engine.session import work_dir
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    responses = spark.read.parquet(f"{sf_small}/geo_responses.parquet")
    table = KeyedTable(spark, work_dir(spark, "half"), ["geoHash"])
    table.replace(G.build_area_dictionary(log.where(F.col("log_id") % 2 == 0), responses))
    P.run_refresh(spark, table, log, responses)
    assert rows_of(table.read()) == rows_of(G.build_area_dictionary(log, responses))


def test_heavy_cell_split_keeps_every_row(spark, sf_small):
    from audience_engine.operators import geo as G
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    area = spark.read.parquet(f"{sf_small}/area_dict.parquet")
    from audience_engine.operators.skew import heavy_keys, lookup_join
    plain = G.attach_business_areas(log, area, split_heavy_cells=False).select("log_id", "geoHash", "area")
    cells = G.assign_geo_cells(log)
    lookup = area.select(F.col("geo_hash").alias("geoHash"), "area")
    with no_broadcast(spark):
        heavy = heavy_keys(cells, "geoHash", max_keys=5, min_rows=2)
        assert heavy.count() == 5
        split = lookup_join(cells, lookup, "geoHash", "left", heavy).select("log_id", "geoHash", "area")
        assert rows_of(plain) == rows_of(split)


def test_records_stay_in_place_for_a_dictionary_above_the_threshold(spark, sf_small):
    from audience_engine.operators import geo as G
    from audience_engine.operators.skew import estimated_bytes
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    area = spark.read.parquet(f"{sf_small}/area_dict.parquet")
    want = rows_of(G.attach_business_areas(log, area).select("log_id", "geoHash", "area"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(estimated_bytes(area) // 10))
    try:
        attached = G.attach_business_areas(log, area).select("log_id", "geoHash", "area")
        assert "hashpartitioning" not in attached._jdf.queryExecution().executedPlan().toString()
        assert rows_of(attached) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_caller_resolver_one_call_per_cell(spark, sf_small):
    """A made-up resolver standing in for a geocoder; each cell is asked once."""
    from audience_engine.operators import geo as G
    log = spark.read.parquet(f"{sf_small}/adlog.parquet")
    area = spark.read.parquet(f"{sf_small}/area_dict.parquet")
    todo = G.find_unresolved_cells(log, area)

    def fake(lon, lat):
        if lon < 0:
            return None
        return '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"near %d"}]}}}' % int(lon)

    responses = G.call_resolver(todo, fake).checkpoint(eager=True)
    assert responses.count() == todo.count()
    assert responses.select("geo_hash").distinct().count() == todo.count()
    resolved = G.resolve_cells(todo, responses)
    row = resolved.join(todo, "geoHash").where(F.col("longitude") >= 0).first()
    assert row is None or row["area"] == f"near {int(row['longitude'])}"


def test_conform_table_checks_keys(spark):
    from audience_engine.sources.tables import KeyViolation, conform_table
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    ok = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    assert conform_table(ok, schema, ["k"]).schema == schema
    with pytest.raises(KeyViolation):
        conform_table(spark.createDataFrame([("a", 1), ("a", 2)], "k string, n int"), schema, ["k"])
    with pytest.raises(KeyViolation):
        conform_table(spark.createDataFrame([(None, 1)], "k string, n int"), schema, ["k"])
