"""Passages that occur more than once in a corpus, found byte by byte.

Every place where ``length`` bytes of text start is a window.  A window
belongs to the smallest hash among its runs of GRAM bytes, its anchor: equal
windows have equal anchors, wherever they are.  Neighbouring windows mostly
share theirs and form one passage.

A passage whose anchor occurs nowhere else is unique.  Of the others, those
that occur several times as a whole are repeated.  What is left meets the different passages of its anchor in a shard, whose suffix array
shows which windows have an equal one (see ``suffix_arrays``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.suffix_arrays import common_prefixes, suffix_array
from audience_engine.llm.words import BASE, mix, text_bytes, text_pieces
from audience_engine.operators.skew import DEFAULT_MAX_HEAVY_KEYS, DEFAULT_MIN_HEAVY_ROWS, heavy_keys, lookup_join
from audience_engine.session import work_dir

GRAM = 48
# Places looked at together, few enough for the processor's cache, and the bytes of one suffix array.
PLACES, SHARD_BYTES = 1 << 16, 1 << 21
# An anchor with more different passages than this is settled window by window.
ANCHOR_PASSAGES = 4096
PASSAGE = "anchor long, body long, key binary, start long, windows long, cyclic boolean"


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, but for the last seven places."""
    out = np.empty(len(data) - 7, np.uint64)
    for k in range(min(8, len(out))):
        out[k::8] = data[k:k + 8 * ((len(data) - k) // 8)].view("<u8")
    return out


def cut_passages(data: np.ndarray, places: np.ndarray, length: int, powers: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, body, start, windows, cyclic) of the passages of texts that start at ``places`` (and end at the next).

    ``body`` is a hash of all bytes.  Only a passage that goes on with the same
    anchor after its first place is left behind can hold equal windows itself;
    it is called cyclic.
    """
    terms = mix(eight_bytes(data)) * powers[:len(data) - 7]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    grams = mix((sums[GRAM - 7:] - sums[:7 - GRAM]) * inverse[:len(sums) + 7 - GRAM])
    anchors = lowest_within(grams, length - GRAM + 1)
    # Windows that reach into the next text belong to none.
    first, last = np.clip(places[:-1], 0, len(anchors)), np.clip(places[1:] - length + 1, 0, len(anchors))
    some = last > first
    inside = np.zeros(len(anchors) + 1, np.int8)
    inside[first[some]] += 1
    np.subtract.at(inside, last[some], 1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    new[first[some]] = True
    start = np.flatnonzero(new)
    windows = np.diff(start, append=len(anchors))
    left = grams[:len(anchors)] == anchors
    left[start + windows - 1] = False
    cyclic = np.logical_or.reduceat(left, start)
    start, windows, cyclic = (x[inside[start]] for x in (start, windows, cyclic))
    body = mix((sums[start + windows + length - 8] - sums[start]) * inverse[start])
    return anchors[start], body, start, windows, cyclic


def list_passages(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, back = BASE, np.uint64(pow(int(BASE), -1, 1 << 64))
        powers, inverse = (np.cumprod(np.full(PLACES + length, x, np.uint64)) for x in (base, back))
        for batch in text_pieces(batches):
            data, places = text_bytes(batch.column("text"))
            for low in range(0, len(data) - length + 1, PLACES):
                part = data[low:low + PLACES + length - 1]
                anchor, body, start, windows, cyclic = cut_passages(part, places - low, length, powers, inverse)
                text = np.searchsorted(places, start + low, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64)), batch.column("key").take(pa.array(text)),
                     pa.array(start + low - places[text]), pa.array(windows), pa.array(cyclic)],
                    ["anchor", "body", "key", "start", "windows", "cyclic"])
    return find


def slice_texts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(anchor, body, bytes) for the passages listed with each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, piece_bytes=SHARD_BYTES):
            data, places = text_bytes(batch.column("text"))
            listed = batch.column("passages")
            each, text = listed.flatten(), pc.list_parent_indices(listed).to_numpy()
            anchor, body, start, windows = (each.field(k) for k in range(4))
            whole, first = data.tobytes(), start.to_numpy() + places[text]
            said = [whole[a:b] for a, b in zip(first, first + windows.to_numpy() + length - 1)]
            yield pa.RecordBatch.from_arrays([anchor, body, pa.array(said, pa.binary())], ["anchor", "body", "bytes"])
    return find


def repeated_windows(length: int) -> Callable[[pa.Table], pa.Table]:
    """(anchor, body, low, high): the windows of a shard's passages that have an equal one there."""
    def find(shard: pa.Table) -> pa.Table:
        said = shard.column("bytes").combine_chunks()
        # Two byte values that no UTF-8 text holds end the passages and the whole.
        whole = b"\xff".join(said.to_pylist()) + b"\xff\xfe"
        text = np.frombuffer(whole, np.uint8) + np.uint8(2)
        sizes = pc.binary_length(said).to_numpy().astype(np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        previous, shared = common_prefixes(text, suffix_array(text))
        passage = np.repeat(np.arange(len(sizes)), sizes + 1)
        room = np.repeat(starts + sizes, sizes + 1) - np.arange(len(passage))
        alike = np.flatnonzero((shared[:len(passage)] >= length) & (room >= length))
        found = np.zeros(len(text) + 1, bool)
        found[alike], found[previous[alike]] = True, True
        low = np.flatnonzero(found[:-1] & ~np.concatenate([[False], found[:-2]]))
        high = np.flatnonzero(found[:-1] & ~found[1:]) + 1
        at = passage[low]
        return pa.table({"anchor": shard.column("anchor").take(pa.array(at)), "body": shard.column("body").take(pa.array(at)),
                         "low": low - starts[at], "high": high - starts[at]})
    return find


def mixed_windows(passages: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows (anchor, body, low, high) of different passages with one anchor.

    ``passages`` are rows (anchor, body, key, start, windows, bodies): one
    place of each passage, and how many different ones the anchor has.
    """
    listed = F.collect_list(F.struct("anchor", "body", "start", "windows")).alias("passages")
    asked = passages.groupBy("key").agg(listed)
    said = (texts.dropDuplicates(["key"]).join(asked, "key").select("text", "passages")
                 .mapInArrow(slice_texts(length), "anchor long, body long, bytes binary"))
    crowded = passages.where(F.col("bodies") > ANCHOR_PASSAGES).select("anchor").distinct()
    said = said.join(crowded.withColumn("crowded", F.lit(True)), "anchor", "left").checkpoint()
    size = said.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1))
    found = (said.where("crowded IS NULL").select(shard.alias("shard"), "anchor", "body", "bytes").groupBy("shard")
                 .applyInArrow(repeated_windows(length), "anchor long, body long, low long, high long"))
    each = (said.where("crowded").select("anchor", "body", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("low"))
                .select("anchor", "body", "low", F.md5(F.substring("bytes", F.col("low") + 1, F.lit(length))).alias("window")))
    often = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single = each.join(often, "window", "left_semi").select("anchor", "body", F.col("low").cast("long"), (F.col("low") + 1).cast("long").alias("high"))
    return found.unionByName(single)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(key, spans): for each text of (key, text), the windows [low, high) that have an equal one anywhere else."""
    path = os.path.join(work_dir(texts.sparkSession, "passages"), "all")
    texts.select("key", "text").mapInArrow(list_passages(length), PASSAGE).write.parquet(path)
    every = texts.sparkSession.read.parquet(path)
    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("cyclic").alias("cyclic")).where("n > 1 OR cyclic")
    hot = anchors.where(F.col("n") >= DEFAULT_MIN_HEAVY_ROWS).orderBy(F.desc("n"), "anchor").limit(DEFAULT_MAX_HEAVY_KEYS)
    some = lookup_join(every, anchors.select("anchor"), "anchor", "inner", hot.select("anchor")).checkpoint()

    place = F.min(F.struct("key", "start", "windows")).alias("place")
    bodies = some.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("copies"), F.max("cyclic").alias("cyclic"), place).checkpoint()
    mixed = (bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("bodies"), F.min("copies").alias("least"), F.max("cyclic").alias("cyclic"))
                   .where("least = 1 AND (bodies > 1 OR cyclic)").select("anchor", "bodies"))
    passages = bodies.join(mixed, "anchor").select("anchor", "body", "copies", "place.*", "bodies").checkpoint()
    # What occurs once as a whole has one place; the rest is repeated at each of its places.
    partly = (mixed_windows(passages, texts, length).join(passages.where("copies = 1"), ["anchor", "body"])
              .select("key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))
    passage = F.struct("anchor", "body").alias("passage")
    copied = bodies.where("copies > 1").select(passage)
    hot = (bodies.where(F.col("copies") >= DEFAULT_MIN_HEAVY_ROWS).orderBy(F.desc("copies"), "anchor", "body")
                 .limit(DEFAULT_MAX_HEAVY_KEYS).select(passage))
    wholly = (lookup_join(some.select("key", "start", "windows", passage), copied, "passage", "inner", hot)
              .select("key", F.col("start").alias("low"), (F.col("start") + F.col("windows")).alias("high")))
    return wholly.unionByName(partly).groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def remove_spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Take out the bytes that the listed windows cover."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            data, places = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            each, text = spans.flatten(), pc.list_parent_indices(spans).to_numpy()
            low, high = (each.field(k).to_numpy() + places[text] for k in range(2))
            change = np.bincount(low, minlength=len(data) + 1) - np.bincount(high + length - 1, minlength=len(data) + 1)
            gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0])
            first = gone[1:] & ~gone[:-1]
            first[places[:-1][places[:-1] < len(data)]] |= gone[1:][places[:-1][places[:-1] < len(data)]]
            removed, runs = (np.concatenate([[0], np.cumsum(x)])[places] for x in (gone[1:], first))
            kept, stay = data[~gone[1:]], places - removed
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(places)), pa.array(np.diff(removed)), pa.array(np.diff(runs)),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(stay.astype(np.int64)), pa.py_buffer(kept)])
                   .cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def remove_repeated(documents: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row: the UTF-8 text without repeated passages.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts anywhere else, in another text or the same one, also overlapping.
    Every copy goes.  ``n_spans`` counts the gaps, and ``kept`` holds the
    remaining bytes, which may begin or end within a character.  Null texts
    count as empty, equal rows are copies of each other, and other columns
    are left out.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages need {2 * GRAM} bytes at least")
    texts = documents.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    spans = repeated_spans(texts, length).checkpoint()
    found = lookup_join(texts, spans, "key", "left", heavy_keys(texts, "key"))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "spans").mapInArrow(
        remove_spans(length), f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept binary")
