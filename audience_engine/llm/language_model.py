"""Language-model scores from a Bloom filter of logarithmic n-gram counts.

Counts of words and word pairs are quantised to powers of two.  An n-gram of
level q is entered q times, with its level, into a Bloom filter; a count is
read back by probing level 1, 2, ... until one is missing.  The filter is built
in cells of the hash range, each by one task, and broadcast to the workers; one
too large for that is read in several passes, each with a range of the cells.

Exact counts of single words give the add-one score that models are held
against: common words come from a broadcast table of bounded size, the rest
from a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.words import BASE, mix, text_bytes, text_pieces, word_hashes
from audience_engine.session import checkpoint_dir

END = np.uint64(0x5DEECE66D1234567)
PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
BITS_PER_ENTRY = 10
# Bytes of the filter that are broadcast at once.
MAX_FILTER_BYTES = 256 << 20
MAX_COMMON = 500_000
PENDING = 3_000_000
STRENGTH = 4.0
UPPER = np.arange(256, dtype=np.uint8)
UPPER[65:91] += 32


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words with an end after each text, and where each text starts."""
    data, starts = text_bytes(texts)
    words, first = word_hashes(UPPER[data], starts)
    out = np.insert(words, first[1:], END)
    return out, first + np.arange(len(first))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text's first follows an end."""
    return mix((np.concatenate([[END], tokens[:-1]]) * BASE + tokens) ^ PAIR)


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def level_bits(keys: np.ndarray, level: int) -> np.ndarray:
    """Three bits of a 64-bit block for each key at a level."""
    spread = mix(keys + BASE * np.full(1, level, np.uint64))
    one = np.uint64(1)
    return (one << (spread & np.uint64(63))) | (one << (spread >> np.uint64(8) & np.uint64(63))) | (
        one << (spread >> np.uint64(16) & np.uint64(63)))


def blocks_for(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(0xFFFFFFFF)) * sizes.astype(np.uint64) >> np.uint64(32)


class CountFilter:
    """Reads quantised counts from cells of the filter, up to the highest level stored."""

    def __init__(self, cells: int, parts: dict[int, bytes], top: int):
        self.shift, self.top = np.uint64(64 - cells.bit_length() + 1), top
        sizes = np.array([len(parts.get(c, b"")) // 8 for c in range(cells)])
        self.sizes, self.heads = sizes, np.cumsum(sizes) - sizes
        self.blocks = np.frombuffer(b"".join(parts[c] for c in sorted(parts)) + bytes(8), np.uint64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count; 0 for a key that isn't in these cells."""
        cell = (keys >> self.shift).astype(np.int64) if len(self.sizes) > 1 else np.zeros(len(keys), np.int64)
        block = self.blocks[self.heads[cell] + blocks_for(keys, self.sizes[cell]).astype(np.int64)]
        found, left = np.zeros(len(keys), np.uint8), np.flatnonzero(self.sizes[cell])
        for level in range(1, self.top + 1):
            bits = level_bits(keys[left], level)
            left = left[(block[left] & bits) == bits]
            if not len(left):
                break
            found[left] = level
        return found


def level_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts from 2^(level-1) to 2^level - 1; 0 for level 0."""
    return np.where(levels > 0, 0.75 * 2.0 ** levels - 0.5, 0.0)


def token_levels(filter: CountFilter, batch: pa.RecordBatch, tokens: np.ndarray) -> list[np.ndarray]:
    """The levels of all words and of all pairs of a batch, with those that earlier passes found."""
    each, which = np.unique(tokens, return_inverse=True)
    found = [filter.levels(each)[which], filter.levels(pairs_of(tokens))]
    if "words" not in batch.schema.names:
        return found
    return [np.maximum(new, np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)) for new, c in zip(found, ("words", "pairs"))]


def add_levels(rows: DataFrame, cells: int, parts: Broadcast, top: int) -> DataFrame:
    """The rows with the levels of their ``words`` and ``pairs``, a byte for each token, as far as ``parts`` hold them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter = CountFilter(cells, parts.value, top)
        for batch in text_pieces(batches):
            tokens, starts = tokens_of(batch.column("text"))
            levels = [[x[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])] for x in token_levels(filter, batch, tokens)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text", "held_out")),
                                              *(pa.array(x, pa.binary()) for x in levels)],
                                             ["doc_id", "text", "held_out", "words", "pairs"])

    return rows.mapInArrow(add, "doc_id long, text string, held_out boolean, words binary, pairs binary")


def cell_ranges(sizes: list[tuple[int, int]], max_bytes: int) -> list[tuple[int, int]]:
    """The first and last cell of each pass, from (cell, bytes) in order: ``max_bytes`` at most, or a single cell."""
    ranges, held = [], 0
    for cell, size in sizes:
        held += size
        if ranges and held <= max_bytes:
            ranges[-1] = (ranges[-1][0], cell)
        else:
            ranges.append((cell, cell))
            held = size
    return ranges or [(0, 0)]


def count_tokens(documents: DataFrame, cells: int) -> DataFrame:
    """(cell, kind, keys, counts) with partial counts of words (kind 1) and pairs (kind 2)."""
    shift = np.uint64(64 - cells.bit_length() + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[np.ndarray], kind: int) -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            cell = (keys >> shift).astype(np.int32) if cells > 1 else np.zeros(len(keys), np.int32)
            heads = np.flatnonzero(np.diff(cell, prepend=-1))
            offsets = pa.array(np.append(heads, len(keys)), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(cell[heads]), pa.array(np.full(len(heads), kind, np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))], ["cell", "kind", "keys", "counts"])

        words, pairs, held = [], [], 0
        for batch in text_pieces(batches):
            tokens, _ = tokens_of(batch.column("text"))
            words.append(tokens)
            pairs.append(pairs_of(tokens))
            held += len(tokens)
            if held >= PENDING:
                yield flush(words, 1)
                yield flush(pairs, 2)
                words, pairs, held = [], [], 0
        if held:
            yield flush(words, 1)
            yield flush(pairs, 2)

    return documents.select("text").mapInArrow(partial, "cell int, kind int, keys array<long>, counts array<long>")


def build_cells(partial: DataFrame) -> DataFrame:
    """(cell, filter, top, keys, counts): the filter's part, its highest level and the exact counts of the words for each cell."""
    def build(table: pa.Table) -> pa.Table:
        kinds = np.repeat(table["kind"].to_numpy(), np.array([len(x) for x in table["keys"]], np.int64))
        keys = table["keys"].combine_chunks().flatten().to_numpy().view(np.uint64)
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        words, pairs = (totals(keys[kinds == k], counts[kinds == k]) for k in (1, 2))
        keys, levels = np.concatenate([words[0], pairs[0]]), np.frexp(np.concatenate([words[1], pairs[1]]).astype(float))[1]
        size = int(levels.sum()) * BITS_PER_ENTRY // 64 + 1
        blocks, place = np.zeros(size, np.uint64), blocks_for(keys, np.full(len(keys), size)).astype(np.int64)
        for level in range(1, int(levels.max()) + 1):
            there = levels >= level
            np.bitwise_or.at(blocks, place[there], level_bits(keys[there], level))
        return pa.table({"cell": table["cell"][:1], "filter": pa.array([blocks.tobytes()], pa.binary()),
                         "top": pa.array([int(levels.max())], pa.int32()),
                         "keys": pa.array([words[0].view(np.int64)], pa.list_(pa.int64())),
                         "counts": pa.array([words[1]], pa.list_(pa.int64()))})

    return partial.groupBy("cell").applyInArrow(build, "cell int, filter binary, top int, keys array<long>, counts array<long>")


def score_texts(documents: DataFrame, held_out, max_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Score each row of (doc_id, text) by a model of the rows that aren't ``held_out``.

    ``held_out`` is a boolean column expression.  Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add
    one, single words) and score: log10 probabilities of the text.  A null text
    counts as empty, which is one end token.  Rows repeat as they come.

    The filter takes about ten bits for each doubling of an n-gram's count.  Its
    cells are broadcast up to ``max_bytes`` at once, and the texts are read once
    for each such range; the scores don't depend on it.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    cells = 1 << max(6, (8 * rows.rdd.getNumPartitions()).bit_length())
    model = build_cells(count_tokens(rows.where(~F.col("held_out")), cells)).checkpoint()
    known = model.select(F.explode(F.arrays_zip("keys", "counts")).alias("k")).select(
        F.col("k.keys").alias("key"), F.col("k.counts").alias("count"))
    sizes = (known.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("all"))
                  .orderBy(F.desc("power")).collect())
    total, distinct = sum(r["all"] for r in sizes), sum(r["n"] for r in sizes)
    room, least = MAX_COMMON, 1 << 62
    for r in sizes:
        room -= r["n"]
        if room < 0:
            break
        least = 2 ** r["power"]
    common = known.where(F.col("count") >= least).orderBy("key").toArrow()
    built = model.select("cell", F.length("filter").alias("bytes"), "top").orderBy("cell").collect()
    top = max((r["top"] for r in built), default=0)
    ranges = cell_ranges([(r["cell"], r["bytes"]) for r in built], max_bytes)

    def broadcast_cells(first: int, last: int) -> Broadcast:
        held = model.where(F.col("cell").between(first, last)).select("cell", "filter")
        return spark.sparkContext.broadcast({r["cell"]: bytes(r["filter"]) for r in held.toLocalIterator()})

    for first, last in ranges[:-1]:
        parts = broadcast_cells(first, last)
        rows = add_levels(rows, cells, parts, top).checkpoint()
        parts.destroy()
    final = broadcast_cells(*ranges[-1])
    shared = spark.sparkContext.broadcast((common["key"].to_numpy().view(np.uint64), common["count"].to_numpy().astype(float)))
    below = np.log10(total + distinct + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = shared.value
        order = np.argsort(keys)
        keys, counts = np.append(keys[order], np.uint64(0xFFFFFFFFFFFFFFFF)), np.append(counts[order], 0.0)
        filter = CountFilter(cells, final.value, top)
        for batch in text_pieces(batches):
            tokens, starts = tokens_of(batch.column("text"))
            each, which = np.unique(tokens, return_inverse=True)
            at = np.searchsorted(keys, each)
            exact = np.where(keys[at] == each, counts[at], 0.0)
            single, together = map(level_counts, token_levels(filter, batch, tokens))
            alone = (single + 1) / (total + distinct + 1)
            # Before a text's first word stands an end, as at the end of each text.
            before = np.roll(single, 1)
            together = np.minimum(together, before)
            model_score = np.log10((together + STRENGTH * alone) / (before + STRENGTH))
            is_common = exact[which] > 0
            rare = np.flatnonzero(~is_common)
            per_text = lambda x: np.add.reduceat(x, starts[:-1])
            offsets = np.searchsorted(rare, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(starts)),
                 pa.array(per_text(is_common.astype(np.int64))), pa.array(per_text(np.log10(exact[which] + 1) - below)),
                 pa.array(per_text(model_score)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[rare].view(np.int64)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = (rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                     "score double, rare array<long>")
                  .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    missing = (scored.select("row", F.explode("rare").alias("key")).join(known.where(F.col("count") < least), "key")
                     .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain")))
    return (scored.join(missing, "row", "left")
                  .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                          F.lit(total).cast("long").alias("train_tokens"),
                          (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score"))
