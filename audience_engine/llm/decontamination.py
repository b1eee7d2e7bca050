"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders.
Runs of five template words are hashed and joined with those of the benchmark.
A document that has most runs of an item holds the question; where values were
replaced, each must be replaced alike throughout, or the match is chance.
Items that are too short or too full of numbers for such runs are found by their
own words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.words import bounded, free_name
from audience_engine.session import checkpoint_dir

WINDOW = 5
# Items of fewer words, such as "yes", occur everywhere by chance.
SHORTEST = 3
# Units of measure and currency that may follow a number.
UNITS = ("mg g kg t mm cm m km mi ft in ml cl l s min h hour hours minute minutes second seconds day days week weeks "
         "month months year years dollar dollars euro euros pound pounds cent cents percent meter meters metre metres "
         "mile miles gram grams liter liters litre litres degree degrees").split()
# Capitalised words that are no names.  Words that can be names, such as Will or May, aren't among them.
COMMON = ("a after all also an and are as assume at before both but by calculate can compute could determine did do does during "
          "each every find first for from given had has have he her here his how however i if in is it its let many more most my "
          "no not now of on one or our she should so some suppose that the their then there these they this those to two was we "
          "were what when where which while who whose why with would you your").split()
# Stands for the separators in a number, so that it remains one word of numerals.
SEPARATOR = "\u3007"


def marked_words(text: Column) -> Column:
    """Lower-case words, with @ before a name, # before a number and ~ before a unit.

    A name is a capitalised word that isn't a common one, also at the start of a
    sentence.  A number with separators (12.5 or 1,000) is one word.
    """
    common = "|".join(w.capitalize() for w in COMMON)
    text = F.regexp_replace(F.translate(text, "@#~", "   "), r"(?=\p{Lu})(?<![\p{L}\p{N}]['’-]?)(?:(?=\p{Lu}\p{Ll})|(?<=\p{Ll},? ))"
                            rf"(?!(?:{common})(?![\p{{L}}\p{{N}}]))", "@")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,:/'’\u00a0\u202f](?=\p{N})", SEPARATOR)
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}@]+", " ")
    words = F.concat(F.lit(" "), words, F.lit(" "))
    numbers = F.regexp_replace(words, r" @?(?=\p{N})", " #")
    units = F.regexp_replace(numbers, rf"(?<=#\p{{N}}{{1,20}}) (?=(?:{'|'.join(UNITS)}) )", " ~")
    return F.trim(F.when(F.rlike(text, F.lit(r"\p{N}")), units).otherwise(words))


def with_windows(rows: DataFrame, slots: bool = False) -> DataFrame:
    """One row for each run of five template words, ``window``; with ``slots`` also its first word's ``value``."""
    kept = [c for c in rows.columns if c != "text"]
    marked = rows.select(*kept, marked_words(F.coalesce("text", F.lit(""))).alias("marked"))
    template = F.when(F.contains("marked", F.lit("@")) | F.contains("marked", F.lit("#")),
                      F.regexp_replace("marked", "([@#~])[^ ]+", "$1")).otherwise(F.col("marked"))
    split = marked.select(*kept, F.transform(F.split(template, " "), lambda w: F.xxhash64(w)).alias("words"),
                          *([F.split("marked", " ").alias("values")] if slots else []))
    count = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    shifted = [F.slice("words", k + 1, count).alias(f"w{k}") for k in range(WINDOW)]
    if slots:
        runs = F.transform("words", lambda _, at: F.slice("values", at + 1, WINDOW))
        shifted.append(F.slice(runs, 1, count).alias("run"))
    # An outer generator, as Spark would test others' input first and so work out the words again.
    rows = split.select(*kept, F.inline_outer(F.arrays_zip(*shifted))).where("w0 IS NOT NULL")
    window = F.xxhash64(*[f"w{k}" for k in range(WINDOW)]).alias("window")
    return rows.select(*kept, window, *([F.get("run", F.lit(0)).alias("value"), "run"] if slots else []))


def spoken_words(text: Column) -> Column:
    """Lower-case words and numbers, without any signs."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def spoken_runs(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """One row for each run of so many words as they stand, ``spoken``."""
    kept = [c for c in rows.columns if c != "text"]
    words = rows.select(*kept, F.transform(spoken_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - k, F.lit(0))).alias(f"w{k}") for k in range(max(sizes))]
    each = words.select(*kept, F.inline_outer(F.arrays_zip(*shifted)))
    runs = [F.when(F.col(f"w{size - 1}").isNotNull(), F.xxhash64(*[f"w{k}" for k in range(size)])) for size in sizes]
    return each.select(*kept, F.explode(F.array(*runs)).alias("spoken")).where("spoken IS NOT NULL")


def find_word_for_word(rows: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, coverage) of the items whose every run of words a document has."""
    size = F.least(F.size(spoken_words(F.col("text"))), F.lit(WINDOW))
    items = items.withColumn("size", size).where(F.col("size") >= SHORTEST).checkpoint()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    runs = [spoken_runs(items.where(F.col("size") == k).select("item_id", "text"), [k]) for k in sizes or [WINDOW]]
    runs = reduce(DataFrame.union, runs).distinct().checkpoint()
    counts = runs.groupBy("item_id").agg(F.count(F.lit(1)).alias("runs"))
    hits = spoken_runs(rows.where(F.lit(bool(sizes))), sizes or [WINDOW]).join(bounded(runs.select("spoken").distinct()), "spoken").distinct()
    return (hits.join(bounded(runs), "spoken").groupBy("doc_id", "text_hash", "item_id").agg(F.count(F.lit(1)).alias("hits"))
                .join(counts, "item_id").where("hits = runs").select("doc_id", "text_hash", "item_id", F.lit(1.0).alias("coverage")))


def chance_matches(found: DataFrame, rows: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """(d, h, i) of those found whose values don't fit the item's.

    Each value of the item must stand for one value of the document, and most
    for one of their own.  Runs that an item has with several values tell nothing,
    and an item found with its own values is no chance match whatever else there is.
    """
    candidates = found.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    again = with_windows(rows.join(bounded(candidates), same, "left_semi"), slots=True).drop("run")
    slot = F.substring("value", 1, 1).isin("@", "#", "~")
    asked = bounded(items.where(slot).groupBy("item_id", "window").agg(F.min("value").alias("asked"), F.max("value").alias("high"))
                         .where("asked = high").drop("high"))
    pairs = again.where(slot).join(asked, "window").groupBy("doc_id", "text_hash", "item_id", "asked", "value").count()
    values = pairs.groupBy("doc_id", "text_hash", "item_id", "asked").agg(
        F.max(F.struct("count", "value")).alias("most"), F.sum("count").alias("all"),
        F.max(F.when(F.col("value") == F.col("asked"), 1).otherwise(0)).alias("kept"))
    fit = values.groupBy("doc_id", "text_hash", "item_id").agg(
        (F.sum("most.count") / F.sum("all")).alias("alike"), F.avg("kept").alias("kept"),
        (F.count_distinct("most.value") / F.count(F.lit(1))).alias("own"))
    return (fit.where((F.col("kept") < least) & ((F.col("alike") < least) | (F.col("own") <= 0.5)))
               .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), F.col("item_id").alias("i")))


def find_benchmark(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, item_id, coverage): the benchmark items that documents contain.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.
    ``coverage`` is the share of the item's distinct runs of five template
    words found in the document, ``least`` or more.  A short item may lack the
    five runs around one edited word, but no more than half of its runs.  Runs with fewer than three
    plain words count for nothing; an item without others must occur word for
    word, but for case and signs.  Items of one or two words are never found.
    Null texts count as empty.  Repeated rows give one result.
    """
    checkpoint_dir(documents.sparkSession)
    plain = F.size(F.filter("run", lambda w: ~F.substring(w, 1, 1).isin("@", "#", "~"))) >= 3
    items = with_windows(benchmark.select("item_id", "text"), slots=True).where(plain).drop("run").checkpoint()
    runs = items.select("item_id", "window").distinct()
    sizes = runs.groupBy("item_id").agg(F.count(F.lit(1)).alias("runs"))
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    wanted = bounded(runs.select("window").distinct())
    hits = with_windows(rows).join(wanted, "window").distinct()
    enough = F.least(least * F.col("runs"), F.greatest(F.col("runs") - WINDOW, F.col("runs") / 2))
    found = (hits.join(bounded(runs), "window").groupBy("doc_id", "text_hash", "item_id")
                 .agg(F.count(F.lit(1)).alias("hits")).join(sizes, "item_id")
                 .withColumn("coverage", F.col("hits") / F.col("runs")).where(F.col("hits") >= enough)
                 .select("doc_id", "text_hash", "item_id", "coverage").checkpoint())
    chance = chance_matches(found, rows, items, least)
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")) & (F.col("item_id") == F.col("i"))
    others = benchmark.select("item_id", "text").join(sizes, "item_id", "left_anti")
    return found.join(chance, same, "left_anti").unionByName(find_word_for_word(rows, others))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item.  Columns stay as they are, whatever their names."""
    known, digest = free_name(documents, "known"), free_name(documents, "digest")
    found = find_benchmark(documents, benchmark, least).select(
        F.col("doc_id").alias(known), F.col("text_hash").alias(digest)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(known)) & (F.xxhash64("text") == F.col(digest))
    return documents.join(bounded(found), same, "left_anti")
