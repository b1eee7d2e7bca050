"""Spelling variants: words that differ from a far more frequent word by one letter.

Words meet the others of their bucket in an index of bit sets: for each
position and letter, the words that have the letter there.  Reading a word
letter by letter, a few word-parallel steps on whole bit sets keep track of
all words that agree so far, and of those that agree but for one replaced,
missing or additional letter.

One edit leaves the first or the last letters of two words equal, so a word
goes to a bucket by its first letters and to one by its last.  The first finds
words with equal first letters, the second those with different ones, and no
pair is found twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.session import checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One edit in a word of twice as many letters leaves so many at one end as they are.
END = 3
# Words of one bucket on average, words of one index, and words looked up together.
BUCKET_WORDS, INDEX_WORDS, ASKED_WORDS = 2048, 8192, 256


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def count_words(documents: DataFrame, min_letters: int = 2 * END, min_count: int = 5) -> DataFrame:
    """(word, n): the words of all texts with A-Z in lower case, and how often they occur."""
    words = F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0)))
    return (documents.select(words.alias("word")).where(F.length("word") >= min_letters)
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


class PositionIndex:
    """Bit sets of the words that have a certain letter at a certain position."""

    def __init__(self, words: list[str]):
        lengths, places = np.array([len(w) for w in words]), np.arange(len(words))
        self.count, self.letters = len(words), {c: k for k, c in enumerate(sorted(set("".join(words))), 1)}
        codes, bit = self.codes(words, lengths.max() + 2), np.uint64(1) << (places % 64).astype(np.uint64)
        self.sets = np.zeros((codes.shape[1], len(self.letters) + 1, -(-len(words) // 64)), np.uint64)
        self.sizes = np.zeros((codes.shape[1] + 1, self.sets.shape[2]), np.uint64)
        np.bitwise_or.at(self.sizes, (lengths, places // 64), bit)
        for at, letters in enumerate(codes.T):
            np.bitwise_or.at(self.sets[at], (letters, places // 64), bit)
        self.sets[:, 0] = 0

    def codes(self, words: list[str], width: int) -> np.ndarray:
        """Each word's letters as numbers; 0 for unknown ones and after the end."""
        out = np.zeros((len(words), width), np.int64)
        for row, word in zip(out, words):
            row[:min(len(word), width)] = [self.letters.get(c, 0) for c in word[:width]]
        return out

    def near(self, words: list[str], same_start: bool) -> np.ndarray:
        """For words of one length, which indexed words are one edit away, as rows of marks.

        Only those whose first letters are (or aren't) the same.  No indexed
        word may be shorter or longer by more than one letter.
        """
        length = len(words[0])
        codes = self.codes(words, length)
        exact = np.full((len(words), self.sets.shape[2]), ~np.uint64(0))
        replaced, missing, added = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        for at in range(length):
            here, letter = self.sets[at], codes[:, at]
            replaced = replaced & here[letter] | exact & ~here[letter]
            missing = (missing & self.sets[at - 1][letter] if at else missing) | exact
            added = (added | exact) & self.sets[at + 1][letter]
            exact = exact & here[letter]
            if at == END - 1:
                start = exact
        found = replaced & self.sizes[length] | missing & self.sizes[length - 1] | (added | exact) & self.sizes[length + 1]
        found &= start if same_start else ~start
        return np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, :self.count].astype(bool)


def look_up(block: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, form_n, form): for each word asked, how many indexed words are near, and the most frequent one."""
    known = block[~block["asked"]].sort_values(["n", "word"], ascending=[False, True])
    asked, out = block[block["asked"]], [pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})]
    lengths = known["word"].str.len()
    for length, alike in asked.groupby(asked["word"].str.len()):
        some = known[(lengths - length).abs() <= 1]
        if len(some) == 0:
            continue
        index, forms, counts = PositionIndex(list(some["word"])), some["word"].to_numpy(), some["n"].to_numpy()
        for k in range(0, len(alike), ASKED_WORDS):
            words = alike["word"].to_numpy()[k:k + ASKED_WORDS]
            near = index.near(list(words), bool(block["by_start"].iloc[0]))
            total, first = near.sum(axis=1), near.argmax(axis=1)
            there = total > 0
            out.append(pd.DataFrame({"word": words[there], "n_near": total[there],
                                     "form_n": counts[first[there]], "form": forms[first[there]]}))
    return pd.concat(out)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): the number of words one edit away and the most frequent of them, of (word, n).

    Words must have six letters or more.  A bucket with many words is spread
    over several indexes, and its words are looked up in each.
    """
    buckets = F.lit(words.count() // BUCKET_WORDS + 1)
    ends = F.array(F.struct(F.lit(True).alias("by_start"), F.substring("word", 1, END).alias("end")),
                   F.struct(F.lit(False).alias("by_start"), F.substring("word", -END, END).alias("end")))
    placed = (words.select("word", "n", F.explode(ends).alias("e"))
                   .select("word", "n", "e.by_start", F.pmod(F.xxhash64("e.end"), buckets).alias("bucket")))
    sizes = placed.groupBy("by_start", "bucket").agg(F.ceil(F.count(F.lit(1)) / INDEX_WORDS).cast("int").alias("parts"))
    placed = placed.join(sizes, ["by_start", "bucket"]).withColumn("own", F.pmod(F.xxhash64("word", "bucket"), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    keys = ["by_start", "bucket", "index", "part"]
    known = placed.select("word", "n", "by_start", "bucket", F.col("own").alias("index"), every.alias("part"), F.lit(False).alias("asked"))
    asked = placed.select("word", "n", "by_start", "bucket", every.alias("index"), F.col("own").alias("part"), F.lit(True).alias("asked"))
    found = known.unionByName(asked).groupBy(*keys).applyInPandas(look_up, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms lead to, of (word, form) without circles.

    Each step doubles the distance that every word looks ahead.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_forms(documents: DataFrame, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of six letters or more that occurs ``min_count`` times.

    Words are runs of Latin letters with A-Z in lower case.  Two are near if
    one added, missing or replaced letter tells them apart.  ``form`` is the
    near word that occurs most (the first in code-point order of equals), if
    it does so at least ``ratio`` times as often; ``root`` is where forms lead
    to in the end.  Null and empty texts have no words, repeated rows count
    each time, and other columns are not looked at.
    """
    checkpoint_dir(documents.sparkSession)
    words = count_words(documents, min_count=min_count).checkpoint()
    judged = words.join(near_words(words), "word", "left").withColumn("own", F.col("best.form_n") >= ratio * F.col("n"))
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(F.col("own"), F.col("best.form")).alias("form"),
                           F.when(F.col("own"), F.col("best.form_n")).alias("form_n")).checkpoint()
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
