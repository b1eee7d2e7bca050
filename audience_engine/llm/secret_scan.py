"""Secret scans with an incremental ledger of text blobs.

Every version of a text is addressed by its content.  The ledger records which
blobs were scanned under which version of the rules; only unseen pairs are
scanned, once per blob however many documents hold it, and findings are joined
back to all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.words import free_name, text_pieces
from audience_engine.session import checkpoint_dir
from audience_engine.sources.tables import path_exists

# Kind, pattern, the group whose length counts, and the least length; case matters unless the pattern says otherwise.
RULES = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 60),
)
RULE_VERSION = "1"
FINDINGS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob binary, rule_version string, findings {FINDINGS}"
COMPILED = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in RULES]
# Runs below the least length never count, so this finds the same spans faster.
COMPILED[2] = ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24)
ASSIGNED = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A).search


def find_secrets(text: str) -> list[dict]:
    """All spans in code points, by start and then in the order of the rules."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(COMPILED):
        if kind == "assign" and not ASSIGNED(text) or kind == "access" and "AKIA" not in text or (
                kind == "private_key" and "-----BEGIN " not in text):
            continue
        found += [(m.start(), order, {"kind": kind, "start": m.start(), "end": m.end()})
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [span for *_, span in sorted(found, key=lambda f: f[:2])]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in text_pieces(batches):
        found = [find_secrets(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], ["blob", "findings"])


def blobs_of(documents: DataFrame) -> DataFrame:
    """(doc_id, text, blob): the documents with the address of their content."""
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                     .withColumn("blob", F.unhex(F.sha2("text", 256))))


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger entries (blob, rule_version, findings) for what the ledger lacks under the present rules.

    One document stands for each blob; the texts of the others are not looked at.
    """
    checkpoint_dir(documents.sparkSession)
    rows = blobs_of(documents)
    unseen = rows.groupBy("blob").agg(F.min("doc_id").alias("reader"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rule_version") == RULE_VERSION), "blob", "left_anti")
    unseen = unseen.select(F.col("blob").alias("b"), "reader").checkpoint()
    # The addresses of a partition take far less memory than one of its batches of texts.
    once = rows.join(unseen.hint("shuffle_hash"), (F.col("blob") == F.col("b"))
                     & F.col("doc_id").eqNullSafe(F.col("reader")), "left_semi")
    return (once.select("blob", "text").mapInArrow(scan, f"blob binary, findings {FINDINGS}")
                .dropDuplicates(["blob"]).select("blob", F.lit(RULE_VERSION).alias("rule_version"), "findings"))


def update_ledger(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger with all blobs of these documents scanned."""
    new = scan_unseen(documents, ledger)
    return (new if ledger is None else ledger.unionByName(new)).checkpoint()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``, empty if there is none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    # Two runs at once may have scanned the same blob.
    return spark.read.schema(LEDGER).parquet(path).dropDuplicates(["blob", "rule_version"])


def extend_ledger(documents: DataFrame, path: str) -> int:
    """Scan what the ledger stored at ``path`` lacks and add it there; returns the number of blobs scanned.

    A run that fails adds nothing, and the next one scans its blobs again.
    """
    new = scan_unseen(documents, read_ledger(documents.sparkSession, path)).checkpoint()
    scanned = new.count()
    if scanned:
        new.write.mode("append").parquet(path)
    return scanned


def document_findings(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """(doc_id, blob, findings) for every document, in any version known to the ledger.

    A null text counts as empty and holds no secrets.  Rows repeat as they come.
    """
    current = update_ledger(documents, ledger).where(F.col("rule_version") == RULE_VERSION)
    found = current.where(F.size("findings") > 0).select("blob", "findings")
    return (blobs_of(documents).select("doc_id", "blob").join(found, "blob", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS))))


def redact_documents(documents: DataFrame, ledger: DataFrame | None = None, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; ``n_chars``, where present, follows.

    The other columns stay as they are, whatever their names.
    """
    address, spans, done = (free_name(documents, name) for name in ("address", "spans", "done"))
    found = (update_ledger(documents, ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("findings") > 0))
             .select(F.col("blob").alias(address), F.col("findings").alias(spans)))
    joined = documents.join(found, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)) == F.col(address), "left")
    # Findings come by start; each adds the text since the last end, and the mark unless it begins inside the last.
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda so_far, f: F.struct(
            F.when(f["start"] >= so_far["end"], F.concat(so_far["text"], F.substring(
                F.col("text"), so_far["end"] + 1, f["start"] - so_far["end"]), F.lit(mark)))
             .otherwise(so_far["text"]).alias("text"),
            F.greatest(so_far["end"], f["end"]).alias("end")))
    joined = joined.withColumn(done, F.when(F.col(spans).isNotNull(), step))
    clean = F.when(F.col(done).isNull(), F.col("text")).otherwise(
        F.concat(F.col(done)["text"], F.substring(F.col("text"), F.col(done)["end"] + 1, F.length("text"))))
    out = joined.withColumn("text", clean)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)
