"""Runnable corpus jobs over a folder of Parquet tables.

Each job takes (spark, data_dir), applies one operator to its whole table and
returns one row per document, page or conversation, with digests in place of
long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_engine.llm import (
    bpe, chat_trees, decontamination, html_text, language_model, line_quality, near_duplicates, periodic_runs,
    repeated_passages, secret_scan, sharding, url_templates,
)
from audience_engine.sources.tables import require_table

SHARDS = 16
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
TOKENIZER_FILE = "byte_bpe_50k.json"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 and its slot there; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = require_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, rows.columns, SHARDS).select(
        *rows.columns, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the text read back from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        encoded = bpe.encode_texts(documents, file.read())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-pair encoding."""
    return token_digests(require_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept once boilerplate lines are gone."""
    return line_quality.judge_documents(require_table(spark, data_dir, "documents")).drop("text_hash", "removed_lines")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicates.duplicate_classes(require_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return decontamination.find_benchmark(require_table(spark, data_dir, "documents"),
                                          require_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Counts and places of the secrets in every document.

    With ``ledger_path``, scans are stored there, and later runs scan only texts
    that none before has seen under the same rules.
    """
    documents, ledger = require_table(spark, data_dir, "documents"), None
    if ledger_path is not None:
        secret_scan.extend_ledger(documents, ledger_path)
        ledger = secret_scan.read_ledger(spark, ledger_path)
    found = secret_scan.document_findings(documents, ledger)

    def of_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = ("assign", "access", "hex")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its path template."""
    return url_templates.judge_urls(require_table(spark, data_dir, "pages"), URL_RULES)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text) and read them back.

    Each turn answers the one before it; turns of equal number follow by role
    and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = turns.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))
    formatted = chat_trees.format_conversations(messages)
    back = formatted.select(F.col("tree_id").alias("conv_id"), "formatted",
                            chat_trees.read_turns(F.col("formatted")).alias("turns"),
                            chat_trees.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(require_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return language_model.score_texts(require_table(spark, data_dir, "documents"), part == 2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many bytes lie in passages that occur elsewhere too, and a digest of the others."""
    kept = repeated_passages.remove_repeated(require_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_run_digests(documents: DataFrame) -> DataFrame:
    """Per text: the number of its periodic runs, the one with most periods, and digests of all runs and of the rest."""
    found = periodic_runs.find_runs(documents)

    def more(run: Column, best: Column) -> Column:
        """Whether a run repeats more often, as exact fractions."""
        return run["length"] * best["period"] > best["length"] * run["period"]

    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
