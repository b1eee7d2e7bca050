"""Laws: components equal a union-find on random graphs; results ignore partitioning."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from audience_engine.operators.graph import connected_components
from audience_engine.plans import reports as P
from audience_engine.operators import reports as R
from audience_engine.sources.tables import log_records
from tests import brute
from tests.conftest import rows_of

edge_lists = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=0, max_size=60)


@settings(max_examples=6, deadline=None)
@given(edge_lists)
def test_components_equal_union_find(spark, edges):
    names = [(f"v{a:02d}", f"v{b:02d}") for a, b in edges]
    df = spark.createDataFrame(names, "src string, dst string")
    want = brute.components([[a, b] for a, b in names])
    assert dict(connected_components(df).collect()) == want


def test_components_ignore_edge_order_and_partitioning(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(400)]
    a = spark.createDataFrame(edges, "src long, dst long")
    b = spark.createDataFrame([(d, s) for s, d in reversed(edges)], "src long, dst long").repartition(7)
    assert dict(connected_components(a).collect()) == dict(connected_components(b).collect())


def test_report_ignores_partitioning(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/adlog.parquet")
    cols = (*R.REGION_DIMS, *R.KPI_COLUMNS)
    one = R.ads_region_report(log_records(log.coalesce(1), cols))
    many = R.ads_region_report(log_records(log.repartition(13, "city"), cols))
    assert rows_of(one) == rows_of(many) == rows_of(P.ads_region_report(spark, odd_dir))
