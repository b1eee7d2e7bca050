"""Tagging against SQL; identity jobs against a plain union-find."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from audience_engine.functions.ids import ID_COLUMNS, PLACEHOLDER_IDS
from audience_engine.operators import identity as ID
from audience_engine.operators.graph import connected_components
from audience_engine.plans import profiles as P
from audience_engine.plans import result_sql
from tests import brute
from tests.conftest import duckdb_rows, no_broadcast

TAG_QUERIES = ["attribute_tags", "keyword_tags", "area_tags", "collect_ids", "pick_main_id",
               "identity_vertices", "identity_edges", "tag_records"]


def test_demo_graph(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("f", "c"), ("e", "f"), ("e", "d"), ("d", "a"), ("a", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    verts = spark.createDataFrame([(v,) for v in "abcdefg"], "id string")
    want = {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "a", "g": "g"}
    assert dict(connected_components(df, verts).collect()) == want
    assert dict(connected_components(df, verts, index_vertices=True).collect()) == want


def test_long_chain_and_star(spark):
    n = 1000
    chain = [(i, i + 1) for i in range(n - 1)] + [(5000, 5000 + j) for j in range(1, 300)]
    df = spark.createDataFrame(chain, "src long, dst long")
    got = dict(connected_components(df).collect())
    assert all(got[i] == 0 for i in range(n))
    assert all(got[5000 + j] == 5000 for j in range(300))


def test_heavy_vertex_path_gives_same_labels(spark):
    edges = [(0, i) for i in range(1, 200)] + [(i, i + 1) for i in range(300, 400)] + [(399, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    plain = dict(connected_components(df).collect())
    with no_broadcast(spark):
        split = dict(connected_components(df, heavy_degree=10, max_heavy=3).collect())
    assert plain == split
    assert set(plain.values()) == {0}


def test_empty_graph(spark):
    df = spark.createDataFrame([], "src string, dst string")
    verts = spark.createDataFrame([("x",)], "id string")
    assert dict(connected_components(df, verts).collect()) == {"x": "x"}


@pytest.fixture(scope="module")
def truth(odd_dir):
    recs = brute.records(odd_dir)
    id_lists = [sorted({v for _, v in brute.record_ids(r)}) for r in recs]
    label = brute.components([ids for ids in id_lists if ids])
    return recs, label


def test_components_match_union_find(spark, odd_dir, truth):
    _, label = truth
    got = dict(P.connected_components(spark, odd_dir).collect())
    assert got == label


def test_components_with_shuffle_joins_and_heavy_ids(spark, odd_dir, truth):
    """Placeholder ids are heavy here; the split path must give the same labels."""
    _, label = truth
    from audience_engine.operators import identity as ID
    from audience_engine.functions.ids import ID_COLUMNS
    from audience_engine.sources.tables import log_records
    recs = log_records(spark.read.parquet(f"{odd_dir}/adlog.parquet"), ID_COLUMNS)
    counts = ID.id_set_counts(ID.record_id_sets(recs))
    vertices = counts.select(F.explode("id_set").alias("id"))
    with no_broadcast(spark):
        got = dict(connected_components(ID.star_edges(counts), vertices, heavy_degree=20, max_heavy=5).collect())
    assert got == label


def test_components_on_numbered_vertices(spark, odd_dir, truth):
    """Large graphs run on long vertex numbers; the labels must not change."""
    _, label = truth
    from audience_engine.operators import identity as ID
    from audience_engine.functions.ids import ID_COLUMNS
    from audience_engine.sources.tables import log_records
    recs = log_records(spark.read.parquet(f"{odd_dir}/adlog.parquet"), ID_COLUMNS)
    counts = ID.id_set_counts(ID.record_id_sets(recs))
    vertices = counts.select(F.explode("id_set").alias("id"))
    got = dict(connected_components(ID.star_edges(counts), vertices, index_vertices=True).collect())
    assert got == label
    with no_broadcast(spark):
        got = dict(connected_components(ID.star_edges(counts), vertices, index_vertices=True,
                                        heavy_degree=20, max_heavy=5).collect())
    assert got == label


def test_canonical_ids_and_device_map(spark, odd_dir, truth):
    recs, label = truth
    names = brute.names(recs, label)
    got = {r["component"]: (r["mainId"], r["main_kind"]) for r in P.canonical_ids(spark, odd_dir).collect()}
    assert got == names
    got_map = dict(P.device_to_profile_map(spark, odd_dir).collect())
    assert got_map == {v: names[c][0] for v, c in label.items()}


def test_component_sizes_and_hot_ids(spark, odd_dir, truth):
    recs, label = truth
    ids_per = Counter(label.values())
    recs_per = Counter()
    per_id = Counter()
    partners = defaultdict(set)
    for r in recs:
        vals = sorted({v for _, v in brute.record_ids(r)})
        if vals:
            recs_per[label[vals[0]]] += 1
        for v in vals:
            per_id[v] += 1
            partners[v].update(set(vals) - {v})
    got = {r["component"]: (r["ids"], r["records"]) for r in P.identity_component_sizes(spark, odd_dir).collect()}
    assert got == {c: (ids_per[c], recs_per[c]) for c in ids_per}
    hot = {r["id"]: (r["records"], r["partners"], r["rank"]) for r in P.hot_identifier_report(spark, odd_dir).collect()}
    cut = sorted(per_id.values(), reverse=True)[49]
    want = {v: (n, len(partners[v]), 1 + sum(1 for m in per_id.values() if m > n))
            for v, n in per_id.items() if n >= cut}
    assert hot == want


def _expected_profiles(odd_dir, recs, ignore=()):
    tags = {row[0]: row[3] for row in duckdb_rows(odd_dir, result_sql("tag_records"))}
    id_lists = [sorted({v for _, v in brute.record_ids(r, ignore)}) for r in recs]
    label = brute.components([ids for ids in id_lists if ids])
    names = brute.names(recs, label, ignore)
    weights = defaultdict(Counter)
    members = set()
    for r, ids in zip(recs, id_lists):
        if ids:
            comp = label[ids[0]]
            members.add(comp)
            for t in tags[r["log_id"]]:
                weights[comp][t] += 1
    out = {}
    for comp in members:
        items = sorted(weights[comp].items(), key=lambda kv: kv[0].encode("utf-8"))
        out[names[comp][0]] = ",".join(f"{t}:{w}" for t, w in items)
    return out, weights, label


def test_build_profiles_match_brute_force(spark, odd_dir, truth):
    recs, _ = truth
    want, weights, label = _expected_profiles(odd_dir, recs)
    assert dict(P.build_profiles(spark, odd_dir).collect()) == want
    merged = {(r["component"], r["tag"]): r["weight"] for r in P.merge_tags(spark, odd_dir).collect()}
    assert merged == {(c, t): w for c, ws in weights.items() for t, w in ws.items()}


def test_build_profiles_ignoring_placeholders(spark, odd_dir, truth):
    recs, _ = truth
    want, _, _ = _expected_profiles(odd_dir, recs, PLACEHOLDER_IDS)
    got = dict(P.build_profiles_ignoring_placeholders(spark, odd_dir).collect())
    assert got == want


def test_tag_prefixes_are_configurable(spark):
    from audience_engine.functions.tags import attribute_tags, tag_set, token_tags
    df = spark.createDataFrame([(1, "D1", None, "x, y,,x")], "adspacetype long, channelid string, sex string, kw string")
    default = df.select(tag_set(attribute_tags({"AD": "adspacetype", "CH": "channelid", "GD": "sex"}),
                                token_tags("kw", "KW"))).first()[0]
    assert default == ["AD1", "CHD1", "KW y", "KWx"]
    custom = df.select(tag_set(attribute_tags({"slot:": "adspacetype"}), token_tags("kw", "kw:"))).first()[0]
    assert custom == ["kw: y", "kw:x", "slot:1"]


def test_disjoint_stars_need_no_rounds(spark):
    edges = [(1, 2), (1, 3), (10, 11), (20, 21), (20, 22), (20, 23)]
    df = spark.createDataFrame(edges, "src long, dst long")
    assert dict(connected_components(df).collect()) == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20, 23: 20}


def test_heavy_keys_are_summed_and_looked_up_like_others(spark, monkeypatch):
    from audience_engine.operators import skew
    rows = [(f"k{i % 7 if i % 2 else 0}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v long")
    least = {k: min(v for key, v in rows if key == k) for k, _ in rows}
    total = {k: sum(v for key, v in rows if key == k) for k, _ in rows}
    split = skew.heavy_keys
    monkeypatch.setattr(skew, "heavy_keys", lambda df, key: split(df, key, min_rows=50))
    got = skew.with_smallest(df, "k", m=F.col("v")).collect()
    assert sorted((r["k"], r["v"]) for r in got) == sorted(rows) and all(r["m"] == least[r["k"]] for r in got)
    sums = skew.by_key(df, "k", skew.heavy_keys(df, "k"), lambda part: part.groupBy("k").agg(F.sum("v")))
    assert dict(sums.collect()) == total


def test_records_with_the_same_ids_are_one_unit(spark, monkeypatch):
    columns = ", ".join(f"{c} string" for c in ID_COLUMNS)
    rows = [(k, *([f"i{k % 2}", None] + [None] * 10)) for k in range(6)]
    records, units = spark.createDataFrame(rows, f"log_id long, {columns}"), []
    numbered = ID.numbered
    monkeypatch.setattr(ID, "numbered", lambda df: units.append(numbered(df)) or units[-1])
    assert sorted(map(tuple, ID.id_names(records).collect())) == [("i0", "i0"), ("i1", "i1")]
    assert units[0].count() == 2
