"""Text quality: basic counts, and lines that many documents of a host repeat.

Lines are normalised and hashed; Spark counts the distinct documents of each
host that hold them.  Lines above the limit are boilerplate and are removed,
and a document that consists of little else is rejected.

Copies of one long text also share lines, which says nothing about boilerplate.
So documents that have next to nothing of their own count once for each group of
near-copies.  Pages of nothing but menus have little of their own, too; what sets
them apart is that their shared lines aren't prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.words import SPACE, bounded, free_name, text_bytes, text_pieces, windows, word_hashes
from audience_engine.operators.skew import lookup_join
from audience_engine.session import checkpoint_dir

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
DIGITS = re.compile(r"\d+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# A document with a smaller share of words outside frequent lines is a near-copy of others.
OWN_SHARE = 0.1
# Prose ends like a sentence or has this many words in a line.
PROSE_WORDS = 12
SENTENCE_END = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f]["'\u201d\u2019\u00bb)\]]*\s*$""")
# Texts are looked at in pieces of this size; arrays over them take some fifty times as much.
FACT_BYTES = 1 << 20
# A line in so many documents is joined where it is, not in one task.
HOT_LINE = 100_000
FACTS = (", ".join(f"{c} long" for c in COUNTS)
         + ", doc_id long, host string, text_hash long, lines array<long>, line_words array<int>, prose array<boolean>")


def line_key(line: str) -> int:
    """A hash of the line without case, spacing and the values of numbers."""
    return xxhash.xxh3_64_intdigest(" ".join(DIGITS.sub("0", line.lower()).split())) - (1 << 63)


def repeated_words(words: np.ndarray, starts: np.ndarray, size: int = 8) -> np.ndarray:
    """Per text: the words within runs of ``size`` words that the text has twice or more."""
    keys, at = windows(words, starts, size)
    text = np.searchsorted(starts, at, side="right") - 1
    keys = keys ^ (text.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    order = np.sort(keys)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(again):
        return np.zeros(len(starts) - 1, np.int64)
    first = at[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
    steps = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + size, minlength=len(words) + 1)[: len(words) + 1]
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])[starts])


def text_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, piece_bytes=FACT_BYTES):
        data, starts = text_bytes(batch.column("text"))
        words, first = word_hashes(data, starts)

        def per_text(wanted: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(wanted)])[starts])

        again, lines, line_words, prose = [], [], [], []
        for text in batch.column("text").to_pylist():
            full = [(line, n) for line in (text or "").split("\n") if (n := len(line.encode().split()))]
            again.append(len(full) - len({line for line, _ in full}))
            keys: dict[int, int] = {}
            sentences: dict[int, bool] = {}
            for line, n in full:
                key = line_key(line)
                keys[key] = keys.get(key, 0) + n
                sentences[key] = n >= PROSE_WORDS or SENTENCE_END.search(line[-20:]) is not None
            lines.append(list(keys))
            line_words.append(list(keys.values()))
            prose.append(list(sentences.values()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (np.diff(first), per_text(~SPACE[data] & (data & 0xC0 != 0x80)),
                                               per_text(SYMBOLS[data]), again, repeated_words(words, first))]
            + [batch.column("doc_id"), batch.column("host"), batch.column("text_hash"),
               pa.array(lines, pa.list_(pa.int64())), pa.array(line_words, pa.list_(pa.int32())),
               pa.array(prose, pa.list_(pa.bool_()))],
            [*COUNTS, "doc_id", "host", "text_hash", "lines", "line_words", "prose"])


def with_line_facts(lines: DataFrame, table: DataFrame) -> DataFrame:
    """The lines that ``table`` has, with its columns; lines of very many documents stay where they are."""
    table = table.checkpoint()
    hot = table.where(F.col("documents") >= HOT_LINE).orderBy(F.desc("documents")).limit(10_000)
    small = bounded(table)
    return lines.join(small, "line") if small is not table else lookup_join(lines, table, "line", "inner", hot)


def judge_documents(documents: DataFrame, host: str = "source", max_documents: int = 30,
                    min_line_words: int = 4, depleted: float = 0.8, min_words: int = 20) -> DataFrame:
    """One row per document: its counts, its boilerplate lines and the verdict.

    ``documents`` has doc_id, text and a host column.  A line of at least
    ``min_line_words`` words that occurs in more than ``max_documents``
    documents of its host is boilerplate (``removed_lines`` holds such keys).
    Near-copies count as one document there: those with the same rarest one
    among these lines and nothing else, or with less than a tenth of their words
    elsewhere and prose in most of these lines.
    ``kept`` is false for a text that fails the basic rules (``base_failed``:
    fewer than ``min_words`` words, or over 30 % of them in repeated runs) and
    for one with more than the share ``depleted`` of its words in boilerplate.
    A null text counts as empty and a null host as a host of its own.  Rows
    repeat as they come; each counts as a document.
    """
    checkpoint_dir(documents.sparkSession)
    facts = (documents.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                              F.xxhash64("text").alias("text_hash"))
                      .mapInArrow(text_facts, FACTS)
                      .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # A line of one host has one key, so that a hot one can be joined by it.
    lines = (facts.select("row", "host", "n_words", F.explode(F.arrays_zip("lines", "line_words", "prose")).alias("l"))
                  .select("row", "n_words", F.xxhash64("host", "l.lines").alias("line"), F.col("l.lines").alias("key"),
                          F.col("l.line_words").alias("words"), "l.prose"))

    common = (lines.where(F.col("words") >= min_line_words).groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
                   .where(F.col("documents") > max_documents))
    shared = with_line_facts(lines, common).checkpoint()
    told = F.sum(F.when(F.col("prose"), F.col("words")).otherwise(0))
    near_copy = (F.sum("words") == F.col("n_words")) | (
        (F.sum("words") > (1 - OWN_SHARE) * F.col("n_words")) & (2 * told > F.sum("words")))
    witnesses = shared.groupBy("row", "n_words").agg(
        F.when(near_copy, F.min(F.struct("documents", "line"))["line"]).alias("copied"))
    seen = shared.join(witnesses.select("row", "copied"), "row").groupBy("line", "documents", "copied").agg(F.count(F.lit(1)).alias("n"))
    boilerplate = (seen.groupBy("line", "documents").agg(F.sum(F.when(F.isnull("copied"), F.col("n")).otherwise(1)).alias("witnesses"))
                       .where(F.col("witnesses") > max_documents).select("line", "documents"))
    removed = (with_line_facts(shared.drop("documents"), boilerplate).groupBy("row")
                     .agg(F.sum("words").alias("removed_words"), F.collect_list("key").alias("removed_lines")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (facts.join(removed, "row", "left")
                 .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
                 .withColumn("base_failed", failed)
                 .withColumn("kept", ~failed & (F.col("removed_words") <= depleted * F.col("n_words")))
                 .select("doc_id", "text_hash", *COUNTS, "base_failed", "kept", "removed_words", "removed_lines"))


def clean_documents(documents: DataFrame, **limits) -> DataFrame:
    """The documents kept by :func:`judge_documents`, without boilerplate lines.

    Columns stay as they are, whatever their names; ``n_chars``, where present,
    follows the text.
    """
    known, digest, removed = (free_name(documents, name) for name in ("known", "digest", "removed"))
    verdicts = (judge_documents(documents, **limits).where("kept")
                .select(F.col("doc_id").alias(known), F.col("text_hash").alias(digest), F.col("removed_lines").alias(removed))
                .dropDuplicates([known, digest]))
    schema = documents.schema

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = batch.column("text").to_pylist()
            for k, gone in enumerate(batch.column(removed).to_pylist()):
                if gone:
                    texts[k] = "\n".join(x for x in texts[k].split("\n") if not x.strip() or line_key(x) not in gone)
            columns = {n: batch.column(n) for n in schema.names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    same = F.col("doc_id").eqNullSafe(F.col(known)) & (F.xxhash64("text") == F.col(digest))
    return documents.join(verdicts, same).drop(known, digest).mapInArrow(strip, schema)
