"""Byte-pair encoding by walking a trie of distinct words.

The encoding of a word's every prefix ends in one certain token.  That last
token depends only on the prefix, so words that share a prefix share its work:
distinct words are visited in sorted order, which is the depth-first order of
their trie, and the last token of each trie node is found once.
A token may end a prefix if it can stand beside the last token of what lies
before it, that is, if merging both would leave the boundary between them.

Texts are first cut before white space that follows a word, where no token
crosses.  Arrow finds the distinct pieces of a batch and puts their tokens in
place, so Python sees each piece once.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count
from operator import ne

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from audience_engine.llm.words import SPACE, text_bytes, text_pieces

# How byte-level BPE splits a text before merging; \s as Unicode's White_Space.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# First bytes of the characters among which Unicode's other white space is.
SPACE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
MAX_CHUNKS = 600_000


def cut_pieces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of all texts start: at each text, and at white space after anything else.

    A character that may be white space beyond ASCII ends no piece.
    """
    cut = SPACE[data]
    cut[1:] &= ~SPACE[data[:-1]]
    cut[2:] &= ~SPACE_LEADS[data[:-2]]
    cut[3:] &= ~SPACE_LEADS[data[:-3]]
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes and decodes with the vocabulary of one byte-level BPE file in JSON."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        symbols = byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if all(c in symbols for c in t)}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(set(t) & set(" \t\n\r\v\f") for t in self.specials):
            raise ValueError("special tokens with white space aren't supported")
        self.bytes = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.table = pa.array([self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)], pa.large_binary())
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (raw(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.rank.setdefault(pair, rank)
            self.made.setdefault(self.ids[left + right], (rank, *pair))
        self.beside: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(WORD).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        # A token that merging never leaves whole can end no prefix.
        self.ends = {b: i for b, i in self.ids.items()
                     if i not in self.made or self.apart(*self.made[i][1:], self.made[i][0])}
        self.longest = max(map(len, self.ends))

    def apart(self, left: int, right: int, limit: int | None = None) -> bool:
        """Whether two tokens stay two when their joined bytes are encoded.

        Undoes, latest first, the merges that built the tokens; the boundary
        holds if no earlier merge would have joined the parts beside it.
        With a limit, only merges of lower rank count.
        """
        limit = len(self.rank) if limit is None else limit
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            last, first = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if last[0] > first[0]:
                limit, left = last[0], last[2]
            elif first[0] >= 0:
                limit, right = first[0] + 1, first[1]
            else:
                return True

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Encode distinct words in the depth-first order of their trie."""
        ends, beside, longest, apart, found = self.ends.get, self.beside, self.longest, self.apart, {}
        path, last = b"", [-1]
        for text, word in sorted((w.encode(), w) for w in words):
            depth = next(compress(count(), map(ne, path, text)), min(len(path), len(text)))
            del last[depth + 1:]
            for end in range(depth + 1, len(text) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ends(text[start:end])
                    if token is not None:
                        pair = last[start], token
                        fits = beside.get(pair)
                        if fits is None:
                            fits = beside[pair] = pair[0] < 0 or apart(*pair)
                        if fits:
                            last.append(token)
                            break
            path, tokens, end = text, [], len(text)
            while end:
                tokens.append(last[end])
                end -= len(self.bytes[last[end]])
            found[word] = tuple(tokens[::-1])
        return found

    def learn(self, chunks: list[str]) -> None:
        """Encode pieces of text; special tokens in them stand for themselves."""
        special = self.special and self.special.search
        split = {c: [w for k, part in enumerate(self.special.split(c)) for w in ([part] if k % 2 else self.split(part))]
                 if special and special(c) else self.split(c) for c in chunks}
        ids = self.encode_words(set(chain.from_iterable(split.values())) - self.specials.keys())
        ids |= {s: (i,) for s, i in self.specials.items()}
        self.chunks.update((c, tuple(chain.from_iterable(map(ids.__getitem__, words)))) for c, words in split.items())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        data, starts = text_bytes(texts)
        heads = cut_pieces(data, starts)
        ends = pa.py_buffer(np.append(heads, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_string(), len(heads), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = [c for c in distinct if c not in self.chunks]
        if len(self.chunks) + len(new) > MAX_CHUNKS:
            self.chunks, self.beside, new = {}, {}, distinct
        # What is learnt holds no cycles; to search it for some takes longer than to learn it.
        gc.disable()
        try:
            self.learn(new)
        finally:
            gc.enable()
        known = pa.array([self.chunks[c] for c in distinct], pa.large_list(pa.int32()))
        tokens = known.take(pieces.indices)
        offsets = tokens.offsets.to_numpy()[np.searchsorted(heads, starts)]
        return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), tokens.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of token ids; bytes that are no UTF-8 become U+FFFD."""
        _, ends, data = self.table.take(ids.flatten()).buffers()
        ends = np.frombuffer(ends, np.int64)[ids.offsets.to_numpy()]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def shared_encoder(spec: str) -> TrieEncoder:
    """One encoder for all tasks of a worker process, so that its tables are built once."""
    return TrieEncoder(spec)


def encode_batches(encoder: TrieEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode and read back a task's texts.

    The worker process lives on for other steps, so the words learnt, which
    take hundreds of MB, are forgotten with the task.
    """
    try:
        for batch in text_pieces(batches):
            ids = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, encoder.decode(ids)],
                                             ["doc_id", "token_ids", "decoded"])
    finally:
        encoder.chunks = {}
        gc.collect()
        pa.default_memory_pool().release_unused()


def encode_texts(documents: DataFrame, spec: str) -> DataFrame:
    """(doc_id, token_ids, decoded) for each row of (doc_id, text).

    ``spec`` is the content of a byte-level BPE file.  Special tokens written
    in a text become their ids.  ``decoded`` is the text read back from the
    ids.  A null or empty text has no tokens.  Rows repeat as they come.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode_batches(shared_encoder(shared.value), batches)

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, decoded string")
