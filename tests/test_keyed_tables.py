"""Keyed tables: what a change writes, what is checked, and what stays readable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from audience_engine.session import work_dir
from audience_engine.sources.tables import KeyedTable, KeyViolation, SchemaMismatch, list_children

ROWS = "k string, part string, v long"


def rows(spark, *values):
    return spark.createDataFrame(list(values), ROWS)


def stored(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def buckets_of(spark, table, version):
    return [n for n in list_children(spark, os.path.join(table.root, f"v={version:08d}", "rows")) if "=" in n]


def test_small_change_writes_its_buckets_only(spark):
    table = KeyedTable(spark, work_dir(spark, "keyed"), ["k", "part"], buckets=64)
    first = spark.range(5000).select(F.col("id").cast("string").alias("k"), F.lit(None).cast("string").alias("part"), F.col("id").alias("v"))
    assert len(buckets_of(spark, table, table.replace(first))) == 64
    before = table.read()
    changed = table.upsert(rows(spark, ("7", None, -7), ("new", None, 1), (None, None, 2)))
    assert len(buckets_of(spark, table, changed)) <= 3
    want = {(str(k), None, -7 if k == 7 else k) for k in range(5000)} | {("new", None, 1), (None, None, 2)}
    assert set(stored(table)) == want and table.read().count() == len(want)
    assert before.count() == 5000 and before.where("v = -7").count() == 0
    assert table.upsert(rows(spark)) == changed


def test_any_order_of_upserts_equals_a_dictionary(spark):
    table, want = KeyedTable(spark, work_dir(spark, "keyed"), ["k", "part"], buckets=4, keep=2), {}
    for n in range(6):
        new = {(None if k == 3 else str(k), "é" if k % 2 else ""): n * 10 + k for k in range(n, 2 * n + 1)}
        want |= new
        table.upsert(rows(spark, *[(*key, v) for key, v in new.items()]))
        assert stored(table) == sorted(((*key, v) for key, v in want.items()), key=str)
    assert len(table.unused_folders(2)) == 0 < len(table.unused_folders(1))


def test_versions_of_earlier_runs_are_listed_but_stay(spark):
    root = work_dir(spark, "keyed")
    KeyedTable(spark, root, ["k"], buckets=1).replace(rows(spark, ("a", "", 1)))
    later = KeyedTable(spark, root, ["k"], buckets=1, keep=1)
    for v in (2, 3):
        later.upsert(rows(spark, ("a", "", v)))
    assert later.unused_folders() == ["v=00000001/rows/key_bucket=0"]
    assert os.path.isdir(os.path.join(root.removeprefix("file:"), later.unused_folders()[0]))


def test_every_writer_is_held_to_the_stored_columns_and_key(spark):
    root = work_dir(spark, "keyed")
    KeyedTable(spark, root, ["k"], check=True).replace(rows(spark, ("a", "", 1)))
    other = KeyedTable(spark, root, ["k"])
    for write in (other.upsert, other.replace):
        with pytest.raises(SchemaMismatch, match="column v is string"):
            write(rows(spark, ("b", "", 1)).withColumn("v", F.col("v").cast("string")))
        with pytest.raises(SchemaMismatch, match="missing column part"):
            write(rows(spark, ("b", "", 1)).drop("part"))
        with pytest.raises(SchemaMismatch, match="more"):
            write(rows(spark, ("b", "", 1)).withColumn("more", F.lit(1)))
        with pytest.raises(KeyViolation, match="NULL"):
            write(rows(spark, (None, "", 1)))
        with pytest.raises(KeyViolation, match="repeated"):
            write(rows(spark, ("b", "", 1), ("b", "", 2)))
    with pytest.raises(SchemaMismatch, match="key"):
        KeyedTable(spark, root, ["k", "part"]).upsert(rows(spark, ("b", "", 1)))
    assert stored(other) == [("a", "", 1)]
