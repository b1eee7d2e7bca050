"""Plain-Python versions of the identity jobs, used as brute-force checks."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from audience_engine.functions.ids import ID_COLUMNS
from audience_engine.functions.text import WHITESPACE


def records(data_dir: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/adlog.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["log_id"], r)
    return list(seen.values())


def usable(value, ignore=()) -> bool:
    return value is not None and value.strip(WHITESPACE) != "" and value not in ignore


def record_ids(r: dict, ignore=()) -> list[tuple[str, str]]:
    return [(c, r[c]) for c in ID_COLUMNS if usable(r[c], ignore)]


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        root = x
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[x] != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            self.parent[rb] = ra


def components(id_lists) -> dict[str, str]:
    """id -> smallest id of its component (union of every list's ids)."""
    uf = UnionFind()
    for ids in id_lists:
        for v in ids:
            uf.find(v)
        for v in ids[1:]:
            uf.union(ids[0], v)
    groups = defaultdict(list)
    for v in list(uf.parent):
        groups[uf.find(v)].append(v)
    label = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for v in members:
            label[v] = smallest
    return label


def rank(kind: str) -> int:
    return ID_COLUMNS.index(kind)


def names(recs, label, ignore=()) -> dict[str, tuple[str, str]]:
    best = {}
    for r in recs:
        for kind, value in record_ids(r, ignore):
            comp = label[value]
            key = (rank(kind), value.encode("utf-8"), kind, value)
            if comp not in best or key < best[comp]:
                best[comp] = key
    return {c: (k[3], k[2]) for c, k in best.items()}
