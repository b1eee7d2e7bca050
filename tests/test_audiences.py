"""Reach, interests, tag response and lookalikes against plain Python; stored tables found again."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from audience_engine.functions.ids import HIDDEN_IDS
from audience_engine.plans import audiences as P
from audience_engine.plans import geo
from audience_engine.plans.reports import run_daily_reports
from audience_engine.session import work_dir
from audience_engine.sources.tables import SchemaMismatch
from tests import brute
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def log(sf_small):
    """(record, its ids, its person) for each record."""
    recs = [(r, [v for _, v in brute.record_ids(r) if v.lower() not in HIDDEN_IDS]) for r in brute.records(sf_small)]
    label = brute.components(ids for _, ids in recs if ids)
    return [(r, ids, label[ids[0]] if ids else None) for r, ids in recs]


def shown(r):
    return r["requestmode"] == 2 and r["iseffective"] == 1


def clicked(r):
    return r["requestmode"] == 3 and r["iseffective"] == 1


def near(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (key, got[key], values)


def test_campaign_reach(spark, sf_small, log):
    want = {}
    for order in {r["adorderid"] for r, *_ in log if shown(r)} - {None, 0}:
        shows = [p for r, _, p in log if r["adorderid"] == order and shown(r)]
        clicks = [p for r, _, p in log if r["adorderid"] == order and clicked(r)]
        known = [p for p in shows if p]
        want[order] = (len(shows), len(clicks), len(set(known)), len(set(clicks) - {None}),
                       len(known) / len(set(known)) if known else None)
    near({r[0]: tuple(r)[1:] for r in P.campaign_reach(spark, sf_small).collect()}, want)


def test_area_interest_index(spark, sf_small, log):
    cells = {r[0]: r[1] for r in geo.assign_geo_cells(spark, sf_small).collect()}
    areas = {r["geo_hash"]: r["area"] for r in pq.read_table(f"{sf_small}/area_dict.parquet").to_pylist()}
    visits, interests = defaultdict(set), defaultdict(set)
    for r, _, person in log:
        if person:
            for area in filter(None, (areas.get(cells[r["log_id"]]) or "").split(",")):
                visits[area].add(person)
            for word in filter(None, (r["keywords"] or "").split(",")):
                interests[word].add(person)
    everyone = len({p for *_, p in log} - {None})
    want = {(a, i): (len(v & w), len(v & w) / len(v) / (len(w) / everyone))
            for a, v in visits.items() for i, w in interests.items() if v & w}
    near({(r[0], r[1]): (r[2], r[3]) for r in P.area_interest_index(spark, sf_small).collect()}, want)


def test_tag_response_and_lookalikes(spark, sf_small, log):
    profiles = pq.read_table(f"{sf_small}/profile_history.parquet").to_pylist()
    holders = defaultdict(set)
    for k, p in enumerate(profiles):
        for pair in p["ids"]:
            holders[pair["value"]].add(k)
    shows, clicks, all_shows, all_clicks, seeds = Counter(), Counter(), 0, 0, set()
    for r, ids, _ in log:
        reached = set().union(*(holders.get(v, set()) for v in ids))
        tags = {t["tag"] for k in reached for t in profiles[k]["tags"]}
        if reached and shown(r):
            shows.update(tags)
            all_shows += 1
        if reached and clicked(r):
            clicks.update(tags)
            all_clicks += 1
            seeds |= reached
    rate = all_clicks / all_shows
    near({r[0]: tuple(r)[1:] for r in P.tag_response_report(spark, sf_small).collect()},
         {t: (n, clicks[t], clicks[t] / n, clicks[t] / n / rate if rate else None) for t, n in shows.items()})

    vectors, whole = [], Counter()
    for k, p in enumerate(profiles):
        vector = Counter()
        for t in p["tags"]:
            vector[t["tag"]] += t["weight"] or 0
        length = math.sqrt(sum(w * w for w in vector.values()))
        vectors.append({t: w / length for t, w in vector.items()} if length else {})
        if k in seeds:
            whole.update(vectors[k])
    size = math.sqrt(sum(w * w for w in whole.values()))
    want = {p["main_id"]: (sum(w * whole[t] for t, w in v.items()) / size if size else 0.0,)
            for k, (p, v) in enumerate(zip(profiles, vectors)) if k not in seeds}
    near({r[0]: (r[1],) for r in P.lookalike_audience(spark, sf_small).collect()}, want)


def test_report_declared_by_a_user(spark, sf_small, log):
    day = "2026-11-05"
    records = spark.read.parquet(f"{sf_small}/adlog.parquet")
    out = work_dir(spark, "own-report")
    path = run_daily_reports(spark, records, out, day, [P.APP_REPORT])[P.APP_REPORT.name]
    want = defaultdict(lambda: [0, 0, set()])
    for r, *_ in log:
        if str(r["ts"].date()) == day and r["appname"] is not None:
            row, first = want[r["appname"]], next((v for _, v in brute.record_ids(r)), None)
            row[0] += shown(r)
            row[1] += clicked(r)
            row[2] |= {first} - {None} if shown(r) else set()
    got = {r["appname"]: (r["ad_show_cnt"], r["ad_click_cnt"], r["devices"]) for r in spark.read.parquet(path).collect()}
    assert got == {app: (s, c, len(d)) for app, (s, c, d) in want.items()}
    wrong = P.DailyReport("wrong", P.app_delivery, ("appname",), P.APP_REPORT.columns, "appname string, ad_show_cnt string")
    with pytest.raises(SchemaMismatch):
        run_daily_reports(spark, records, out, day, [wrong])


def test_dictionary_is_built_then_updated(spark, sf_small):
    path = work_dir(spark, "named-dictionary")
    first = rows_of(geo.update_area_dictionary(spark, sf_small, path))
    assert rows_of(geo.update_area_dictionary(spark, sf_small, path)) == first == rows_of(geo.refresh_area_dictionary(spark, sf_small))
    table = geo.KeyedTable(spark, work_dir(spark, "new-dictionary"), [geo.G.CELL])
    log, responses = (spark.read.parquet(f"{sf_small}/{n}.parquet") for n in ("adlog", "geo_responses"))
    geo.update_dictionary(spark, table, None, responses)
    assert table.read() is None
    geo.update_dictionary(spark, table, log, responses)
    assert rows_of(table.read()) == rows_of(geo.build_area_dictionary(spark, sf_small))


def test_interests_of_places_meet_by_a_persons_number(spark, sf_small):
    """Persons are numbers here: no id text travels with their places and interests."""
    plan = P.area_interest_index(spark, sf_small)._jdf.queryExecution().toString()
    assert "hashpartitioning(person#" in plan and "component#" not in plan
