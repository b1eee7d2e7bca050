"""Near-duplicate documents by weighted MinHash signatures.

A text is the multiset of its runs of five words.  Its signature follows
BagMinHash: each distinct run starts a Poisson process for every power-of-two
interval of weights below its count, whose points hit random components; a
component keeps its earliest point.  Points later than every component's
earliest are never generated.  Two signatures agree in a component with a
probability equal to the texts' weighted Jaccard similarity.

Texts that agree in a whole band of components are candidates.  They are
compared by exact multiset overlap, and links form classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.words import free_name, mix, text_bytes, text_pieces, windows, word_hashes
from audience_engine.operators.graph import connected_components
from audience_engine.session import checkpoint_dir

SHINGLE = 5
BANDS, ROWS = 36, 6
# Texts and runs (on average) of one block that a task compares with another, and runs looked at together.
BLOCK_TEXTS, BLOCK_RUNS, BLOCK_COLUMNS = 2048, 2_000_000, 1024
# Text signed at once: the points of its runs take a hundred times as much memory.
SIGNED_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, run, count) for the distinct five-word runs of each text.

    A shorter text is one run of all its words; a text without words has none.
    """
    words, first = word_hashes(data, starts)
    keys, at = windows(words, first, SHINGLE)
    text = np.searchsorted(first, at, side="right") - 1
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        there = first[short] + k < first[short + 1]
        whole[there] = mix(whole[there] * GOLDEN + words[first[short[there]] + k])
    keys, text = np.concatenate([keys, whole]), np.concatenate([text, short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    return text[heads], keys[heads], np.diff(np.append(heads, len(keys)))


def bag_minhash(text: np.ndarray, keys: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The earliest point of each of ``size`` components for each text (infinite for an empty one)."""
    signature = np.full(texts * size, np.inf)
    levels = 1 + np.frexp(counts - 1.0)[1]
    which = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    doc, weight = text[which], counts[which].astype(float)
    state = mix(keys[which] + level.astype(np.uint64) * GOLDEN)
    time, points = np.zeros(len(which)), 1
    while len(state):
        draws = mix(state[:, None] + np.arange(1, points + 1, dtype=np.uint64) * GOLDEN)
        gaps = -np.log1p(-(draws >> np.uint64(11)).astype(float) / 2.0 ** 53) / width[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        again = mix(draws)
        place = (again >> np.uint64(32)).astype(float) / 2.0 ** 32 * width[:, None] + low[:, None]
        part = (again & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        ok = place < weight[:, None]
        np.minimum.at(signature, (doc[:, None] * size + part.astype(np.int64))[ok], times[ok])
        latest = signature.reshape(texts, size).max(axis=1)
        time = times[:, -1]
        live = time < latest[doc]
        state, time, doc = mix(state[live]), time[live], doc[live]
        low, width, weight = low[live], width[live], weight[live]
        points = min(2 * points, 64)
    return signature.reshape(texts, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each signature."""
    bits = mix(signatures.view(np.uint64)).reshape(len(signatures), bands, rows)
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for k in range(rows):
        out = mix(out * GOLDEN + bits[:, :, k])
    return out.view(np.int64)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, piece_bytes=SIGNED_BYTES):
        data, starts = text_bytes(batch.column("text"))
        found = bag_minhash(*shingles(data, starts), batch.num_rows, BANDS * ROWS)
        keys = band_keys(found, BANDS, ROWS)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), bands, pa.array(np.isfinite(found[:, 0]))],
                                         ["id", "bands", "full"])


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted Jaccard similarity of the two texts of each row."""
    for batch in text_pieces(text_pieces(batches, "one"), "other"):
        sides = [shingles(*text_bytes(batch.column(c))) for c in ("one", "other")]
        text, keys, counts = (np.concatenate(x) for x in zip(*sides))
        order = np.lexsort((keys, text))
        text, keys, counts = text[order], keys[order], counts[order]
        both = np.flatnonzero((keys[1:] == keys[:-1]) & (text[1:] == text[:-1]))
        total = np.bincount(text, counts, batch.num_rows)
        shared = np.bincount(text[both], np.minimum(counts[both], counts[both + 1]), batch.num_rows)
        score = shared / np.maximum(total - shared, 1)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(score)], ["a", "b", "similarity"])


def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, runs): a text's runs; the first, second, ... of equal runs count as different ones."""
    for batch in text_pieces(batches):
        text, keys, counts = shingles(*text_bytes(batch.column("text")))
        which = np.repeat(np.arange(len(keys)), counts)
        turn = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        ends = np.searchsorted(text[which], np.arange(batch.num_rows + 1))
        runs = pa.array(mix(keys[which] + turn.astype(np.uint64) * GOLDEN).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)],
                                         ["id", "runs"])


def block_overlaps(strays: pa.Table, others: pa.Table) -> np.ndarray:
    """The number of runs that each text of one table shares with each text of the other."""
    sides = []
    for side in (strays, others):
        runs = side.column("runs").combine_chunks()
        sides.append((np.repeat(np.arange(len(runs)), np.diff(runs.offsets)), runs.flatten().to_numpy()))
    both = np.intersect1d(*(runs for _, runs in sides))
    shared = np.zeros((len(strays), len(others)), np.float32)
    for start in range(0, len(both), BLOCK_COLUMNS):
        part, marks = both[start:start + BLOCK_COLUMNS], []
        for (text, runs), side in zip(sides, (strays, others)):
            place = np.minimum(np.searchsorted(part, runs), len(part) - 1)
            there = part[place] == runs
            marks.append(np.zeros((len(side), len(part)), np.float32))
            marks[-1][text[there], place[there]] = 1
        shared += marks[0] @ marks[1].T
    return shared


def class_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Finds one link (a, b) for each two classes that a block of texts joins."""
    def find(block: pa.Table) -> pa.Table:
        strays, others = (block.filter(pc.equal(block.column("stray"), x)) for x in (True, False))
        shared = block_overlaps(strays, others)
        sizes = [pc.list_value_length(side.column("runs")).to_numpy() for side in (strays, others)]
        classes = [side.column("class").to_numpy() for side in (strays, others)]
        links = []
        for k in range(0, max(len(strays), 1), 256):
            some = shared[k:k + 256].astype(float)
            alike = some >= threshold * (sizes[0][k:k + 256, None] + sizes[1] - some)
            links.append(np.argwhere(alike & (classes[0][k:k + 256, None] != classes[1])) + [k, 0])
        a, b = np.concatenate(links).T
        once = np.unique(np.stack([classes[0][a], classes[1][b]]), axis=1, return_index=True)[1]
        return pa.table({"a": strays.column("id").take(pa.array(a[once])), "b": others.column("id").take(pa.array(b[once]))})
    return find


def links_between_classes(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join the classes within a band, of (band, id, class, head).

    Every text outside its band's class ``head`` is compared with all texts of
    the band that have another class.  Blocks of texts meet in one task each,
    so that no row is made per pair.
    """
    needed = members.select("id").distinct()
    runs = texts.join(needed, "id", "left_semi").select("id", "text").mapInArrow(list_runs, "id long, runs array<long>").checkpoint()
    members = members.join(runs.select("id", F.size("runs").alias("size")), "id")
    stray = F.col("class") != F.col("head")

    def blocks(size: Column) -> Column:
        return F.ceil(F.greatest(F.count(size) / BLOCK_TEXTS, F.sum(size) / BLOCK_RUNS)).cast("int")

    counts = members.groupBy("band").agg(blocks(F.col("size")).alias("n"), blocks(F.when(stray, F.col("size"))).alias("m"))
    members = members.join(counts, "band").withColumn("hash", F.xxhash64("id", "band"))
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("n", "m")}
    others = members.select("band", "id", "class", F.lit(False).alias("stray"), F.pmod("hash", "n").cast("int").alias("y"), every["m"].alias("x"))
    strays = members.where(stray).select("band", "id", "class", F.lit(True).alias("stray"), every["n"].alias("y"),
                                         F.pmod("hash", "m").cast("int").alias("x"))
    return (others.unionByName(strays).join(runs, "id").groupBy("band", "x", "y")
                  .applyInArrow(class_links(threshold), "a long, b long").distinct().checkpoint())


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Of the pairs (a, b) of text ids, those whose texts are similar enough."""
    joined = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
                   .join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a"))
    return (joined.select("a", "b", "one", "other").mapInArrow(overlaps, "a long, b long, similarity double")
                  .where(F.col("similarity") >= threshold).select("a", "b").distinct().checkpoint())


def band_members(signed: DataFrame) -> DataFrame:
    """(band, id, weight) for bands with several texts; weight: how many texts share bands with this one."""
    each = signed.where("full").select(F.explode("bands").alias("band"), "id")
    several = each.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = each.join(several.select("band"), "band").distinct().checkpoint()
    sizes = members.groupBy("band").count()
    weights = members.join(sizes, "band").groupBy("id").agg(F.sum("count").alias("weight"))
    return members.join(weights, "id").checkpoint()


def duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, class_id) for each row: near-duplicates share a class.

    Two texts are linked if the weighted Jaccard similarity of their five-word
    runs reaches ``threshold``; classes are the connected groups, named by
    their smallest doc_id that no other class has, or by a text hash if there
    is none.  Equal texts are always in one class, also texts without words
    (null counts as empty).  Rows repeat as they come.

    In each band the text that shares most bands with others leads and is
    compared with all.  What that leaves in another class than its band's
    leader is then compared with every text of the band outside its class.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("id", F.xxhash64("text"))
    signed = rows.select("id", "text").mapInArrow(sign, "id long, bands array<long>, full boolean").checkpoint()
    names = rows.groupBy("id").agg(F.min("doc_id").alias("name")).checkpoint()
    members = band_members(signed)
    # Only texts that share a band with another are compared; they are stored once, one row of each.
    asked = names.join(members.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("i"), "name")
    texts = (rows.join(asked, (F.col("id") == F.col("i")) & F.col("doc_id").eqNullSafe(F.col("name")), "left_semi")
                 .select("id", "text").checkpoint())
    leaders = members.groupBy("band").agg(F.max(F.struct("weight", "id")).alias("top"))
    led = members.join(leaders, "band").select("band", F.col("top.id").alias("a"), F.col("id").alias("b")).where("a != b")
    links = similar_pairs(led.select("a", "b").distinct(), texts, threshold)
    classes = connected_components(links, src="a", dst="b").checkpoint()

    labels = classes.select("id", "component")
    grouped = (members.join(labels, "id", "left").join(leaders.select("band", F.col("top.id").alias("leader")), "band")
                      .select("band", "id", "leader", F.coalesce("component", "id").alias("class")).checkpoint())
    heads = grouped.where("id = leader").select("band", F.col("class").alias("head"))
    asked = grouped.where("id != leader").select("band", "id", "class")
    mixed = (asked.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                  .where("low < high").select("band"))
    more = links_between_classes(asked.join(mixed, "band").join(heads, "band").checkpoint(), texts, threshold)
    if not more.isEmpty():
        classes = connected_components(links.union(more), src="a", dst="b").checkpoint()
    found = (rows.select("doc_id", "id").join(classes.select("id", "component"), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")).checkpoint())
    own = (found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component").alias("component"), F.max("component").alias("high"))
                .where("component = high").groupBy("component").agg(F.min("doc_id").alias("name")))
    return found.join(own, "component", "left").select(
        "doc_id", F.col("id").alias("text_hash"), F.coalesce("name", "component").alias("class_id"))


def drop_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest doc_id, if any has one.

    Columns stay as they are, whatever their names.
    """
    known, digest = free_name(documents, "known"), free_name(documents, "digest")
    classes = duplicate_classes(documents, threshold).groupBy("class_id", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    first = (classes.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "rows")).alias("first"))
                    .select(F.col("first.doc_id").alias(known), F.col("first.text_hash").alias(digest), "first.rows").checkpoint())
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    same = (text_hash == F.col(digest)) & F.col("doc_id").eqNullSafe(F.col(known))
    once, often = (documents.join(first.where(c).drop("rows"), same, "left_semi") for c in ("rows = 1", "rows > 1"))
    if first.where("rows > 1").isEmpty():
        return once
    return once.unionByName(often.withColumn(digest, text_hash).dropDuplicates([digest]).drop(digest))
