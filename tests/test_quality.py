"""Quality reports against SQL; sketches against exact answers within their stated error."""

from __future__ import annotations

import bisect

import pytest

from audience_engine.plans import quality as P
from audience_engine.plans import result_sql
from tests.conftest import duckdb_rows, rows_of

EXACT = ["device_id_quality_report", "delivery_duplicates_by_day", "late_arrivals_by_day", "top_keyword_tags"]


@pytest.mark.parametrize("name", EXACT)
def test_quality_matches_sql(spark, odd_dir, name):
    df = getattr(P, name)(spark, odd_dir)
    assert rows_of(df) == duckdb_rows(odd_dir, result_sql(name))


MAIN_ID_SQL = result_sql("pick_main_id")


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_approx_distinct_devices(spark, sf_mid):
    exact = duckdb_rows(sf_mid, f"""
        WITH m AS ({MAIN_ID_SQL}), r AS (SELECT DISTINCT ON (log_id) log_id, region, city FROM adlog)
        SELECT region, city, count(DISTINCT mainId) FROM r JOIN m USING (log_id) GROUP BY 1, 2""")
    got = {(r[0], r[1]): r[2] for r in P.approx_distinct_devices_by_city(spark, sf_mid).collect()}
    assert len(got) == len(exact)
    for region, city, n in exact:
        assert _within(got[(region, city)], n), (region, city, n, got[(region, city)])


def test_approx_audience_size(spark, sf_mid):
    exact = duckdb_rows(sf_mid, """SELECT t.tag, count(DISTINCT main_id)
        FROM (SELECT main_id, unnest(tags) AS t FROM profile_history) GROUP BY 1""")
    got = dict((r[0], r[1]) for r in P.approx_audience_size_by_tag(spark, sf_mid).collect())
    assert len(got) == len(exact)
    for tag, n in exact:
        assert _within(got[tag], n)


def test_approx_quantiles_rank_error(spark, sf_mid):
    values = duckdb_rows(sf_mid, """SELECT region, list(winprice ORDER BY winprice)
        FROM (SELECT DISTINCT ON (log_id) * FROM adlog) WHERE iswin = 1 AND winprice IS NOT NULL
        AND NOT isnan(winprice) GROUP BY region""")
    got = {r[0]: (r[1], r[2], r[3]) for r in P.approx_winprice_quantiles_by_region(spark, sf_mid).collect()}
    assert len(got) == len(values)
    for region, vals in values:
        n = len(vals)
        for q, est in zip((0.5, 0.9, 0.99), got[region]):
            lo, hi = bisect.bisect_left(vals, est), bisect.bisect_right(vals, est)
            target = q * n
            assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1, (region, q, est)


def test_approx_top_keywords_bounds(spark, sf_mid):
    exact = dict((r[0], r[1]) for r in duckdb_rows(sf_mid, """
        WITH r AS (SELECT DISTINCT ON (log_id) * FROM adlog),
        t AS (SELECT DISTINCT log_id, 'KW' || k AS tag FROM
              (SELECT log_id, unnest(string_split(keywords, ',')) AS k FROM r) WHERE k <> '')
        SELECT tag, count(*) FROM t GROUP BY tag"""))
    n = duckdb_rows(sf_mid, "SELECT count(DISTINCT log_id) FROM adlog")[0][0]
    got = dict((r[0], r[1]) for r in P.approx_top_keywords(spark, sf_mid).collect())
    for tag, c in exact.items():
        if c >= 0.01 * n:
            assert tag in got
        if c < 0.005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n


def test_top_items_of_few_rows(spark):
    from audience_engine.operators.sketches import approx_top_items
    rows = [(["a", "b"],)] * 50 + [(["c"],)] * 30 + [([f"x{i}"],) for i in range(40)]
    df = spark.createDataFrame(rows, "tags array<string>").repartition(3)
    got = dict((r[0], r[1]) for r in approx_top_items(df, "tags", min_share=0.2).collect())
    assert set(got) == {"a", "b", "c"}
    assert all(abs(got[k] - v) <= 0.01 * 120 for k, v in {"a": 50, "b": 50, "c": 30}.items())


@pytest.mark.parametrize("name", ["keyword_trend_by_day"])
def test_trend_matches_sql(spark, odd_dir, name):
    assert rows_of(getattr(P, name)(spark, odd_dir)) == duckdb_rows(odd_dir, result_sql(name))


def test_daily_active_devices_matches_sql(spark, odd_dir):
    from audience_engine.plans import reports
    got = reports.daily_active_devices_by_city(spark, odd_dir)
    assert rows_of(got) == duckdb_rows(odd_dir, result_sql("daily_active_devices_by_city"))


def test_tag_kind_reach_within_error(spark, sf_mid):
    exact = dict(duckdb_rows(sf_mid, """
        SELECT regexp_extract(t.tag, '^(AD|CH|PN|CN|GD|AG|KW|A)', 1) AS kind, count(DISTINCT main_id)
        FROM (SELECT main_id, unnest(tags) AS t FROM profile_history) WHERE kind <> '' GROUP BY 1"""))
    got = dict((r[0], r[1]) for r in P.tag_kind_reach(spark, sf_mid).collect())
    assert got.keys() == exact.keys()
    for kind, n in exact.items():
        assert _within(got[kind], n), (kind, n, got[kind])


def test_tag_kinds_by_hand():
    import re
    kinds = {"AD2": "AD", "ADorbra": "A", "AG34": "AG", "AGanmer": "A", "Amarket": "A", "KWads": "KW", "GD1": "GD", "CNx": "CN"}
    assert {tag: re.match(P.TAG_KIND_PATTERN, tag)[1] for tag in kinds} == kinds
