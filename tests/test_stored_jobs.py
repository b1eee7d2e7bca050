"""Jobs that store what they learn: hubs, arrivals, periods and geocoder calls, against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from audience_engine.functions.ids import HIDDEN_IDS, ID_COLUMNS
from audience_engine.operators import geo as G
from audience_engine.operators import identity as ID
from audience_engine.plans import geo, profiles, reports, result_sql
from audience_engine.session import work_dir
from audience_engine.sources.tables import KeyedTable, list_children, read_dated_report
from tests import brute
from tests.conftest import duckdb_rows, rows_of


def hubs_of(id_lists, limit):
    partners = defaultdict(set)
    for ids in id_lists:
        for a in ids:
            partners[a] |= set(ids) - {a}
    suspects = {a for a, others in partners.items() if len(others) > limit}
    clean = [[a for a in ids if a not in suspects] for ids in id_lists]
    label, groups = brute.components([ids for ids in clean if ids]), defaultdict(set)
    for ids, rest in zip(id_lists, clean):
        for a in set(ids) & suspects if rest else ():
            groups[a].add(label[rest[0]])
    return {a for a in suspects if len(groups[a]) > limit}


@pytest.mark.parametrize("limit", [2, 10])
def test_people_without_hubs(spark, sf_small, odd_dir, limit):
    for folder in (sf_small, odd_dir):
        records = brute.records(folder)
        hubs = hubs_of([[v for _, v in brute.record_ids(r)] for r in records], limit)
        label = brute.components([ids for r in records if (ids := [v for _, v in brute.record_ids(r, hubs)])])
        names = brute.names(records, label, hubs)
        want = {(a, False, names[c][0]) for a, c in label.items()} | {(a, True, None) for a in hubs}
        assert hubs and {tuple(r) for r in profiles.people_without_hub_ids(spark, folder, limit=limit).collect()} == want


def test_unknown_hub_is_found_and_an_owner_of_many_devices_stays(spark):
    # Made up: "shared" is on the devices of 12 strangers; "home" links 12 devices that meet elsewhere too.
    sets = [["shared", f"s{k:02}"] for k in range(12)] + [["home", f"h{k:02}"] for k in range(12)] + [[f"h{k:02}", f"h{k + 1:02}"] for k in range(11)]
    df = spark.createDataFrame([(sorted(s),) for s in sets], "id_set array<string>")
    assert [r["id"] for r in ID.hub_ids(df).collect()] == ["shared"]


def test_profiles_take_a_stored_list_of_hubs(spark, sf_small):
    path = work_dir(spark, "hubs")
    people = {r["mainId"] for r in profiles.people_without_hub_ids(spark, sf_small, path).collect()} - {None}
    stored = profiles.build_profiles(spark, sf_small, hubs_path=path).collect()
    assert {r["mainId"] for r in stored} == people and len(stored) == len(people)


def usable_ids(pairs):
    return [(k, v) for k, v in pairs if brute.usable(v) and v.lower() not in HIDDEN_IDS]


def profiles_by_arrival(history_rows, records, tags, factor):
    """Every unit's tags with their final weight, summed over linked units."""
    day = lambda t: t.astimezone(dt.timezone.utc).date() if t.tzinfo else t.date()
    arrived = [day(r["recv_ts"]) for r in records]
    first, last = min(arrived), max(arrived)
    units = [(usable_ids((p["kind"], p["value"]) for p in r["ids"]),
              [(t["tag"], t["weight"] * factor ** ((last - first).days + 1)) for t in r["tags"]]) for r in history_rows]
    for r, came in zip(records, arrived):
        weight = factor ** (last - min(day(r["ts"]), came)).days
        units.append((usable_ids((c, r[c]) for c in ID_COLUMNS), [(t, weight) for t in tags[r["log_id"]]]))
    units = [u for u in units if u[0]]
    label = brute.components([[v for _, v in ids] for ids, _ in units])
    ids, sums = defaultdict(set), defaultdict(Counter)
    for pairs, weights in units:
        ids[label[pairs[0][1]]] |= set(pairs)
        for tag, weight in weights:
            sums[label[pairs[0][1]]][tag] += weight or 0
    for person, pairs in ids.items():
        yield min(pairs, key=lambda p: (brute.rank(p[0]), p[1].encode()))[1], tuple(sorted(pairs)), tuple(sorted(sums[person].items()))


def as_people(df):
    return sorted((r["main_id"], tuple(map(tuple, r["ids"])), tuple((t["tag"], round(t["weight"], 6)) for t in r["tags"])) for r in df.collect())


def test_backfill_equals_the_daily_runs(spark, odd_dir):
    log, out, alone = spark.read.parquet(f"{odd_dir}/adlog.parquet"), work_dir(spark, "period"), work_dir(spark, "days")
    summary = reports.backfill_daily_reports(spark, odd_dir, out_dir=out)
    assert rows_of(summary) == duckdb_rows(odd_dir, result_sql("backfill_daily_reports"))
    days = [str(r["report_date"]) for r in summary.select("report_date").distinct().orderBy("report_date").collect()]
    for day in (days[0], days[-1]):
        for name, path in reports.run_daily_reports(spark, log, alone, day).items():
            for suffix in ("", "_rejected"):
                one = read_dated_report(spark, f"{path}{suffix}", day)
                many = read_dated_report(spark, f"{out}/{name}{suffix}", day, schema=one.schema)
                assert rows_of(one) == rows_of(many), (name + suffix, day)
    # A corrected day without records replaces its own report and no other.
    before = read_dated_report(spark, f"{out}/report_data_region").where(F.col("report_date") != days[1]).count()
    reports.run_reports_of_period(spark, log.where(F.col("region") == "none such"), out, days[1], days[1])
    reports.run_reports_of_period(spark, log.where(F.col("region").isNull()), out, days[1], days[1])
    assert read_dated_report(spark, f"{out}/report_data_region").count() == before


def test_period_report_equals_a_full_scan(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        path = work_dir(spark, "kpis")
        got = rows_of(reports.ads_period_report(spark, folder, path).withColumn("devices", F.round("devices")))
        assert got == duckdb_rows(folder, result_sql("ads_period_report"))
        log = spark.read.parquet(f"{folder}/adlog.parquet")
        reports.store_daily_kpis(log, path, "2026-11-05", "2026-11-06")
        assert rows_of(reports.period_report(spark, path).withColumn("devices", F.round("devices"))) == got


def center(cell):
    low, high = [-180.0, -90.0], [180.0, 90.0]
    for k, bit in enumerate("".join(f"{'0123456789bcdefghjkmnpqrstuvwxyz'.index(c):05b}" for c in cell)):
        middle = (low[k % 2] + high[k % 2]) / 2
        (low if bit == "1" else high)[k % 2] = middle
    return (low[0] + high[0]) / 2, (low[1] + high[1]) / 2


def metres(lon, lat, lons, lats):
    lon, lat, lons, lats = (np.radians(x) for x in (lon, lat, lons, lats))
    part = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(part, 1)))


def nearest_of(points, cells, limit):
    """Each point against every cell."""
    names = sorted(cells)
    lons, lats = np.array([center(c) for c in names]).T
    for log_id, lon, lat, own in points:
        away = metres(lon, lat, lons, lats) if own else np.array([np.inf])
        at = names.index(own) if own in cells else int(away.argmin())
        yield (log_id, names[at], cells[names[at]], round(float(away[at]), 3)) if own and (own in cells or away[at] <= limit) else (log_id, None, None, None)


@pytest.mark.parametrize("limit", [300.0, 20_000.0])
def test_nearest_areas(spark, sf_small, limit):
    log = spark.read.parquet(f"{sf_small}/adlog.parquet").dropDuplicates(["log_id"])
    area = spark.read.parquet(f"{sf_small}/area_dict.parquet")
    cells = {r["geo_hash"]: r["area"] for r in area.where("area IS NOT NULL").collect()}
    points = [tuple(r) for r in G.assign_geo_cells(log).select("log_id", "longitude", "latitude", G.CELL).collect()]
    got = {(*r[:3], r[3] if r[3] is None else round(r[3], 3)) for r in G.nearest_business_areas(log, area, limit).collect()}
    assert got == set(nearest_of(points, cells, limit)) and any(r[3] for r in got)


def test_nearest_areas_at_the_edges_of_the_map(spark):
    rng = np.random.default_rng(5)
    lon = np.concatenate([rng.uniform(-180, 180, 60), rng.choice([-180, -179.999, 179.999, 180], 60)])
    lat = np.concatenate([rng.choice([-90, -89.99, 89.98, 90], 60), rng.uniform(-0.02, 0.02, 60)])
    places = G.assign_geo_cells(spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lon, lat))],
                                                      "log_id long, longitude double, latitude double")).checkpoint()
    area = places.where("log_id % 3 = 0").select(F.col(G.CELL).alias("geo_hash"), F.lit("a").alias("area")).distinct()
    cells = {r[0]: "a" for r in area.collect()}
    want = set(nearest_of([tuple(r) for r in places.select("log_id", "longitude", "latitude", G.CELL).collect()], cells, 2000.0))
    got = {(*r[:3], r[3] if r[3] is None else round(r[3], 3)) for r in G.nearest_business_areas(places.drop(G.CELL), area, 2000.0).collect()}
    # Cells at one distance but for rounding may change places at the poles.
    assert {(r[0], r[3]) for r in got} == {(r[0], r[3]) for r in want}


def test_failed_calls_are_repeated(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        answers = defaultdict(list)
        for r in pq.read_table(f"{folder}/geo_responses.parquet").to_pylist():
            answers[r["geo_hash"]].append(r)
        areas = {(r["geo_hash"], r["fetched_at"], r["http_status"]): r["area"] for r in geo.extract_business_areas(spark, folder).toPandas().to_dict("records")}
        want = set()
        for (cell,) in geo.find_unresolved_cells(spark, folder).select(G.CELL).collect():
            rows = sorted(answers[cell], key=lambda r: (r["fetched_at"], r["http_status"], r["body"] is not None, r["body"] or ""))
            good = next((k for k, r in enumerate(rows) if r["http_status"] == 200 and r["body"] is not None), None)
            want.add((cell, len(rows) if good is None else good + 1, good is not None))
        out = geo.geocode_with_retries(spark, folder).collect()
        assert {(r[0], r["calls"], r["area"] is not None) for r in out} == want and len(areas) > 0


def test_restart_calls_no_answered_cell_again(spark):
    log = spark.createDataFrame([(k / 10, 10.0) for k in range(12)], "longitude double, latitude double")
    dictionary, queue = (KeyedTable(spark, work_dir(spark, n), [G.CELL], check=True) for n in ("cells", "calls"))
    dictionary.replace(spark.createDataFrame([], f"{G.CELL} string, area string"))
    calls = work_dir(spark, "log-of-calls")
    body = '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"x"}]}}}'

    def flaky(share):
        # Made up: a geocoder that never answers for some places.
        def resolver(lon, lat):
            if round(lon * 10) % share == 0:
                raise TimeoutError
            return body
        return G.live_geocoder(resolver, at_once=2, max_calls=3, wait_seconds=0.01)

    def stopped(waiting):
        if waiting.where("calls = 2").count():
            raise KeyboardInterrupt
        return flaky(3)(waiting)

    with pytest.raises(KeyboardInterrupt):
        geo.geocode_cells(spark, dictionary, queue, log, stopped)
    assert Counter(r["calls"] for r in queue.read().collect()) == {1: 8, 2: 4}
    geo.geocode_cells(spark, dictionary, queue, log, flaky(6))
    assert Counter((r["calls"], r["area"]) for r in queue.read().collect()) == {(1, "x"): 8, (3, "x"): 2, (3, None): 2}
    assert dictionary.read().count() == 10 and not list_children(spark, calls)
