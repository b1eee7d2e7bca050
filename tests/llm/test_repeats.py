"""Repeated passages, periodic runs and spelling variants against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from audience_engine.llm import jobs, periodic_runs, repeated_passages, spelling
from audience_engine.llm.suffix_arrays import common_prefixes, suffix_array
from audience_engine.llm.words import mix

DOCS = "doc_id long, text string, key string, passages string, n long"
# Made up for the tests: nulls, blanks, repeated rows, texts of one letter, and columns named like those used inside.
ODD = [(1, None), (None, ""), (2, " \n\t "), (3, "é 中文 🙂\x85x"), (3, "é 中文 🙂\x85x"), (4, "word " * 30_000), (5, "a" * 3000),
       (6, "x" * 199), (7, "x" * 200), (None, "ab" * 300), (None, "ab" * 300)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "k", "p", 1) for row in ODD], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def made_texts(count, seed):
    """Texts put together from pieces of a few common ones and words of their own."""
    rng = random.Random(seed)
    own = lambda n: " ".join("".join(rng.choice("abcdé中") for _ in range(rng.randint(1, 9))) for _ in range(n))
    common = [own(300) for _ in range(6)]
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 4)):
            text, start = rng.choice(common), rng.randint(0, 1500)
            parts += [text[start:start + rng.randint(0, 400)], own(rng.randint(0, 40))]
        yield "".join(parts)


@given(st.lists(st.integers(1, 4), max_size=40), st.integers(1, 3))
@settings(max_examples=300, deadline=None)
def test_suffixes_are_in_order(symbols, times):
    text = bytes(symbols) * times + b"\0"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    array = np.frombuffer(text, np.uint8)
    assert suffix_array(array).tolist() == order
    previous, shared = common_prefixes(array, np.array(order))
    for a, b in zip(order, order[1:]):
        assert previous[b] == a and shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def without_repeats(texts, length=200):
    """Every window counted; all bytes of those seen twice go."""
    texts = [(text or "").encode() for text in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"x" * length
        yield len(text), sum(gone) // ord("x"), len(bytes(gone).replace(b"\0", b" ").split()), bytes(c for c, x in zip(text, gone) if not x)


def assert_repeats_go(df):
    rows = df.select("doc_id", "text").collect()
    want = Counter((r["doc_id"], *rest) for r, rest in zip(rows, without_repeats(r["text"] for r in rows)))
    out = repeated_passages.remove_repeated(df).collect()
    assert Counter((*r[:4], bytes(r["kept"])) for r in out) == want


def test_repeated_passages_go_everywhere(spark, sf_small, odd, none):
    assert_repeats_go(spark.read.parquet(os.path.join(sf_small, "documents.parquet")))
    assert_repeats_go(odd.where("doc_id IS NULL OR doc_id != 4"))
    assert repeated_passages.remove_repeated(none).count() == 0


@pytest.mark.parametrize("crowd", [1, 4096])
def test_small_shards_and_crowded_anchors_change_nothing(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "ANCHOR_PASSAGES", crowd)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    texts = list(enumerate(made_texts(150, 3)))
    assert_repeats_go(spark.createDataFrame(texts, "doc_id long, text string").repartition(5))


def test_long_texts_are_cut_in_parts(spark, monkeypatch):
    passages = repeated_passages.list_passages(200)
    monkeypatch.setattr(repeated_passages, "PLACES", 1000)
    import pyarrow as pa
    texts = [*made_texts(20, 5), "", "x" * 5000]
    batch = pa.record_batch({"key": [str(k).encode() for k in range(len(texts))], "text": texts})
    windows = Counter()
    for part in passages([batch]):
        for r in part.to_pylist():
            windows.update((r["key"], r["start"] + k) for k in range(r["windows"]))
    assert windows == Counter((str(k).encode(), i) for k, t in enumerate(texts) for i in range(len(t.encode()) - 199))


def runs_of(words, min_words=24, min_periods=3):
    """Each period tried at each place."""
    out = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            size, part = j - i + q, words[i:j + q]
            if j > i and size >= max(min_words, min_periods * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                out.append((i, size, q))
            i = j + (j == i)
    return sorted(out)


def cyclic_words(rng):
    words = [rng.randint(0, rng.choice([1, 3, 40])) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        cycle = [rng.randint(0, rng.choice([1, 5, 99])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))]
        size = rng.randint(len(cycle), 5 * len(cycle) + 20)
        words += (cycle * size)[:size] + [rng.randint(0, 99) for _ in range(rng.randint(0, 9))]
    return words


def test_all_runs_are_found():
    rng = random.Random(1)
    for _ in range(150):
        texts = [cyclic_words(rng) for _ in range(rng.randint(1, 6))]
        sizes = np.array([len(t) for t in texts])
        found = periodic_runs.sequence_runs(mix(np.array(sum(texts, []), np.uint64) + np.uint64(7)), sizes, 24, 3)
        want = [(s + int(sizes[:k].sum()), n, q) for k, t in enumerate(texts) for s, n, q in runs_of(t)]
        assert list(zip(*(x.tolist() for x in found))) == want


def test_word_order_without_cubes_has_no_runs():
    words = np.array([bin(k).count("1") % 2 for k in range(1 << 13)], np.uint64)
    assert len(periodic_runs.sequence_runs(mix(words + np.uint64(1)), np.array([len(words)]), 24, 3)[0]) == 0


def test_runs_collapse_to_their_first_period(spark, odd, none):
    rng = random.Random(2)
    made = [(k, "\n ".join(f"é{w}" for w in cyclic_words(rng))) for k in range(60)]
    rows = made + [row for row in ODD if row[0] != 4]
    out = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in out.collect())
    want = Counter()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = runs_of(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        want[doc_id, len(words), tuple(runs), b" ".join(kept).decode()] += 1
    assert got == want
    long = periodic_runs.find_runs(odd.where("doc_id = 4")).first()
    assert [tuple(r) for r in long["runs"]] == [(0, 30_000, 1)] and long["collapsed"] == "word"
    assert periodic_runs.find_runs(none).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    # Made up: 30 words of period 2 and 24 of period 1, then 48 of period 2.
    text = "a b " * 15 + "x " * 24 + "c d " * 24
    row = jobs.word_run_digests(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 30, 24, 1, 24_000) and row[1][1:6] == (0, None, None, None, None)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def forms_of(counts):
    """All pairs of words compared."""
    near = defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if abs(len(a) - len(b)) < 2 and one_edit(a, b)]
    best = {w: min(near[w], key=lambda b: (-counts[b], b)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root


@pytest.mark.parametrize("index_words", [8192, 16])
def test_variants_equal_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng, counts = random.Random(4), {}
    for stem in ("abcdef", "aaaaaa", "abcabcabc", "çedille", "b" * 3000):
        for _ in range(40):
            word, count = stem, 5 ** rng.randint(1, 5)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "ç", "ab"]) + word[at + rng.randint(0, 1):]
            if len(word) >= 6:
                counts[word] = count
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    monkeypatch.setattr(spelling, "count_words", lambda documents, min_count: words)
    out = spelling.spelling_forms(words).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(forms_of(counts), key=str)


def test_words_are_counted_in_whole_texts(spark, odd, none):
    # Made up: upper case, a letter outside A-Z that keeps its case, and marks between words.
    text = "Écoles,ÉCOLES école_s " * 3 + "Straße7STRASSE " * 6
    df = spark.createDataFrame([(1, text), (None, text), (2, None)], "doc_id long, text string")
    assert dict(map(tuple, spelling.count_words(df).collect())) == {"Écoles": 12, "straße": 12, "strasse": 12}
    assert spelling.spelling_forms(none).count() == 0
    assert spelling.spelling_forms(odd).count() == 0
