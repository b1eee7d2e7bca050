"""Corpus operators on cases that a real corpus brings: menus, short questions, odd columns, reruns."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from audience_engine.llm import decontamination, jobs, line_quality, near_duplicates, secret_scan, sharding

DOCS = "doc_id long, text string, source string, n_chars long"


def own_words(k, n):
    return " ".join("".join("abcdefghij"[int(d)] for d in f"{k}{j:03}") for j in range(n))


def test_pages_of_nothing_but_menus_are_rejected(spark):
    menu = "\n".join(f"menu entry number {chr(97 + k)} here" for k in range(12))
    article = "\n".join(f"{own_words(900 + k, 7)}." for k in range(12))
    rows = [(k, f"{menu}\n{own_words(k, 3)}", "a") for k in range(200)]
    rows += [(1000 + k, f"{article}\n{own_words(k, 3)}", "a") for k in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_quality.clean_documents(df).collect()}
    assert kept == {k: text for k, text, _ in rows if k >= 1000}


def boilerplate_by_hand(rows, limit):
    """doc_id -> words in boilerplate, by counting lines in plain Python."""
    keys, holders = {}, defaultdict(set)
    for i, text, host in rows:
        keys[i] = Counter()
        for line in (text or "").split("\n"):
            keys[i][line_quality.line_key(line)] += len(line.encode().split())
        for line, n in keys[i].items():
            if n >= 4:
                holders[host, line].add(i)
    common = {k: len(v) for k, v in holders.items() if len(v) > limit}
    prose = {line_quality.line_key(x) for _, t, _ in rows for x in (t or "").split("\n")
             if re.search(r"[.!?][\"')]*\s*$", x) or len(x.encode().split()) >= 12}
    witnesses = defaultdict(set)
    for i, _, host in rows:
        shared = {line: n for line, n in keys[i].items() if (host, line) in common}
        total, of = sum(keys[i].values()), sum(shared.values())
        copy = of == total or of > 0.9 * total and 2 * sum(n for x, n in shared.items() if x in prose) > of
        for line in shared:
            witnesses[host, line].add(frozenset(x for x in shared if common[host, x] == min(common[host, y] for y in shared))
                                      if copy else i)
    return {i: sum(n for line, n in keys[i].items() if len(witnesses[host, line]) > limit) for i, _, host in rows}


def test_boilerplate_equals_counting_by_hand(spark, sf_small):
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text", F.lit("all").alias("source"))
    rows = [tuple(r) for r in table.collect()]
    want = boilerplate_by_hand(rows, 3)
    found = {r["doc_id"]: r["removed_words"] for r in line_quality.judge_documents(table, max_documents=3).collect()}
    assert any(want.values()) and found == want


# Made-up questions.
SHORT = [(1, "What is 12 + 30?"), (2, "Who wrote Hamlet?"), (3, "Compute 12 * 30 + 4 and 7 * 8 + 9 now"), (4, "7 8 9 10 11 12 13"), (5, "yes"), (6, None)]


def test_short_and_numeric_questions_are_found_word_for_word(spark):
    items = spark.createDataFrame(SHORT, "item_id long, text string")
    rows = [(i, f"Some say: {t} Others don't, yes.") for i, t in SHORT]
    rows += [(10, "What is 13 + 30?"), (11, "Who wrote this?"), (12, "8 9 10 11 12 13 7 8 9"), (13, "who WROTE\nhamlet"), (14, None), (15, "what is")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark(df, items).collect())
    assert found == [(1, 1), (2, 2), (3, 3), (4, 4), (13, 2)]


def test_values_of_an_item_stand_for_values_of_their_own(spark):
    ask = ("{0} has {1} apples in a basket and {2} has {3} pears in a bag. "
           "How many pieces of fruit do {0} and {2} have when they put them together?")
    items = spark.createDataFrame([(1, ask.format("Tom", 5, "Anna", 9))], "item_id long, text string")
    rows = [(1, ask.format("Tom", 5, "Anna", 9)), (2, ask.format("Boris", 7, "Clara", 4)), (3, ask.format("Bob", 5, "Bob", 5)),
            (4, " ".join(ask.format(a, k, b, k + 3) for k, (a, b) in enumerate([("Tim", "Eva"), ("Leo", "Ida"), ("Max", "Zoe")], 20))
             + " " + ask.format("Tom", 5, "Anna", 9))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.find_benchmark(df, items).collect()) == [1, 2, 4]


CLASHING = ["known", "KNOWN_", "digest", "removed", "removed_lines", "address", "spans", "done", "findings", "blob", "rows", "row", "id",
            "text_hash", "__id", "__hash", "d", "h", "i"]


@pytest.mark.parametrize("stage", [
    line_quality.clean_documents, near_duplicates.drop_duplicates, secret_scan.redact_documents,
    lambda df: decontamination.drop_contaminated(df, df.sparkSession.createDataFrame(SHORT, "item_id long, text string")),
])
def test_extra_columns_of_any_name_stay(spark, stage):
    # Made-up credentials.
    rows = [(k, f"{own_words(k, 30)} token=abcdefgh{k}", "a", 1) for k in range(3)]
    df = spark.createDataFrame(rows, DOCS).select("*", *[F.lit(name).alias(name) for name in CLASHING])
    out = stage(df)
    assert out.columns == df.columns and out.count() == 3
    assert all(r[name] == name for r in out.collect() for name in CLASHING)


def test_shard_keys_may_have_any_name(spark):
    df = spark.range(50).select(F.col("id").alias("cell"), F.lit(1).alias("start"), F.lit(2).alias("stop"), F.lit(3).alias("rank"))
    out = sharding.shard_rows(df, df.columns, 4)
    assert out.columns == [*df.columns, "shard", "slot"] and sorted(r["cell"] for r in out.collect()) == list(range(50))


def test_stored_ledger_scans_each_text_once(spark, tmp_path):
    # Made-up credentials.
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, "token=abcdefgh"), (2, "plain"), (3, "plain"), (4, None)], "doc_id long, text string")
    more = first.union(spark.createDataFrame([(5, "secret=12345678")], first.schema))
    assert [secret_scan.extend_ledger(df, path) for df in (first, first, more, more)] == [3, 0, 1, 0]
    more.write.parquet(str(tmp_path / "documents.parquet"))
    stored = jobs.document_secrets(spark, str(tmp_path), path)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, jobs.document_secrets(spark, str(tmp_path)).collect()))
    assert secret_scan.extend_ledger(more, path) == 0


def test_pipeline_stages_pass_on_what_they_should(spark, tmp_path):
    # Made-up texts with a made-up credential and a made-up benchmark question.
    line = "all rights reserved by the owner of this page"
    rows = [(k, f"{own_words(k, 40)}\n{line}", "a", 0) for k in range(40)]
    rows += [(100, rows[0][1], "a", 0), (0, rows[0][1], "a", 0), (101, f"{own_words(101, 40)} Who wrote Hamlet?", "a", 0),
             (102, f"{own_words(102, 40)} token=abcdefgh", None, None), (103, None, None, None), (None, own_words(104, 30), "b", 1), (105, "", "b", 0)]
    df = spark.createDataFrame(rows, DOCS).withColumn("known", F.lit("x"))
    spark.createDataFrame(SHORT, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = df, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left[name] = {r["doc_id"]: r.asDict() for r in docs.collect()}
        assert name == "tokenise" or docs.columns == df.columns
        assert name == "quality" or docs.count() == len(left[name])
    want = set(range(40)) | {101, 102, None}
    assert set(left["quality"]) == want | {100} and left["quality"][5]["text"] == own_words(5, 40)
    assert set(left["deduplicate"]) == want
    assert set(left["decontaminate"]) == set(left["redact"]) == set(left["tokenise"]) == want - {101}
    assert left["redact"][102]["text"] == f"{own_words(102, 40)} [secret]"
    df.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
