"""A training corpus in five stages: clean, de-duplicate, decontaminate, redact, tokenise.

Each stage takes (spark, docs, data_dir), works on all that its predecessor
kept, and is written as a table before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from audience_engine.llm import decontamination, jobs, line_quality, near_duplicates, secret_scan
from audience_engine.session import work_dir
from audience_engine.sources.tables import require_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, and documents that fail the quality rules."""
    return line_quality.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain benchmark items."""
    return decontamination.drop_contaminated(docs, require_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return secret_scan.redact_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; digests prove that it reads back unchanged."""
    return jobs.token_digests(docs)


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("decontaminate", decontaminate),
          ("redact", redact), ("tokenise", tokenise)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents; returns the last one's table."""
    docs, folder = require_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
