"""Connected components of a large undirected graph.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component to a
star around its smallest vertex in O(log n) rounds, unlike label propagation,
which needs as many rounds as the graph's diameter.

Each round is two aggregations and two lookup joins.  The aggregation per
vertex is combined inside each task before the shuffle, so a vertex linked
to a third of the graph costs no single task more than its share; the join
that sends each edge its endpoint's minimum routes the heaviest vertices
through a broadcast of their (bounded) rows.  Every round's final edges are
written as a reliable checkpoint, so lineage stays short and a lost executor
only recomputes one round.  The graph is never collected.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from audience_engine.operators.skew import DEFAULT_MAX_HEAVY_KEYS, heavy_keys, lookup_join
from audience_engine.session import checkpoint_dir


class ComponentsDidNotConverge(RuntimeError):
    pass


def _star_step(pairs: DataFrame, heavy_degree: int, max_heavy: int) -> DataFrame:
    """Join each (u, v) pair with m(u) = least(u, min v over u's pairs).

    The per-vertex minimum and degree are computed once and cached for the
    step; vertices of degree ``heavy_degree`` or more (at most ``max_heavy``)
    join map-side against a broadcast of their minimum.
    """
    stats = (pairs.groupBy("u")
                  .agg(F.min("v").alias("mv"), F.count(F.lit(1)).alias("deg"))
                  .select("u", F.least(F.col("u"), F.col("mv")).alias("m"), "deg")
                  .persist())
    heavy = (stats.where(F.col("deg") >= heavy_degree)
                  .orderBy(F.col("deg").desc(), F.col("u")).limit(max_heavy).select("u"))
    return lookup_join(pairs, stats.select("u", "m"), "u", "inner", heavy), stats


def _large_star(edges: DataFrame, heavy_degree: int, max_heavy: int) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    linked, stats = _star_step(both, heavy_degree, max_heavy)
    # Only the next small-star step reads this; it is kept in executor
    # storage, and the small-star output is the round's checkpoint.
    out = (linked.where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
                 .persist(StorageLevel.MEMORY_AND_DISK))
    out.count()
    stats.unpersist()
    return out


def _small_star(edges: DataFrame, heavy_degree: int, max_heavy: int) -> DataFrame:
    # Edges arrive as (a, b) with b < a: each vertex's smaller neighbours.
    down = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    linked, stats = _star_step(down, heavy_degree, max_heavy)
    moved = linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = stats.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = (moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()
                .checkpoint(eager=True))
    stats.unpersist()
    return out


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex has at most one parent and no parent has one."""
    roles = edges.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    bad = (roles.groupBy("n").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
                .where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))))
    return bad.limit(1).count() == 0


def _long_components(edges: DataFrame, max_rounds: int, heavy_degree: int, max_heavy: int) -> DataFrame:
    """(a, b) star edges, child to root, for (src, dst) edges of integral vertices."""
    current = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
                    .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                    .distinct()
                    .checkpoint(eager=True))
    if _is_star_forest(current):
        # Id sets that never overlap arrive as stars already: nothing to shrink.
        return current
    for _ in range(max_rounds):
        large = _large_star(current, heavy_degree, max_heavy)
        current = _small_star(large, heavy_degree, max_heavy)
        large.unpersist()
        if _is_star_forest(current):
            return current
    raise ComponentsDidNotConverge(f"no star forest after {max_rounds} rounds")


def vertex_index(edges: DataFrame, vertices: DataFrame | None, src: str, dst: str) -> DataFrame:
    """(id, vid): every vertex numbered by a long that follows the vertices' order.

    A range-partitioned sort puts each partition's vertices after the previous
    partition's, and ``monotonically_increasing_id`` numbers rows by partition
    then position, so the smallest vid is the smallest id.  The numbering is
    written as a reliable checkpoint, so recomputation can never renumber.
    """
    ids = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    return (ids.where(F.col("id").isNotNull()).distinct()
               .orderBy("id")
               .withColumn("vid", F.monotonically_increasing_id())
               .checkpoint(eager=True))


def _by_vid(df: DataFrame, index: DataFrame, column: str, out: str) -> DataFrame:
    lookup = index.select(F.col("id").alias(column), F.col("vid").alias(out))
    return lookup_join(df, lookup, column, "inner", heavy_keys(df, column)).drop(column)


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, src: str = "src",
                         dst: str = "dst", max_rounds: int = 60, heavy_degree: int = 100_000,
                         max_heavy: int = DEFAULT_MAX_HEAVY_KEYS,
                         index_vertices: bool = True) -> DataFrame:
    """Label every vertex with the smallest vertex of its component: (id, component).

    ``edges`` are undirected (direction is ignored; self-loops and duplicates
    are fine).  ``vertices`` (column ``id``) adds vertices without edges,
    which form components of their own.  Integral vertices are used as they
    are.  Other ordered types (strings compare in binary order) are first
    numbered by :func:`vertex_index`, so every round shuffles and aggregates
    8-byte keys with hash aggregation, and labels are translated back at the
    end.  ``index_vertices=False`` works on the ids themselves.
    """
    checkpoint_dir(edges.sparkSession)
    kind = edges.schema[src].dataType
    if isinstance(kind, IntegralType) or not index_vertices:
        stars = _long_components(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")),
                                 max_rounds, heavy_degree, max_heavy)
        labels = stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
            stars.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        if vertices is None:
            return labels
        return (vertices.select("id").distinct()
                        .join(labels, "id", "left")
                        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))

    index = vertex_index(edges, vertices, src, dst)
    pairs = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where(
        F.col("s").isNotNull() & F.col("d").isNotNull() & (F.col("s") != F.col("d")))
    numbered = _by_vid(_by_vid(pairs, index, "s", "src"), index, "d", "dst")
    stars = _long_components(numbered, max_rounds, heavy_degree, max_heavy)
    roots = stars.select(F.col("a").alias("vid"), F.col("b").alias("cvid"))
    every = (index.join(roots, "vid", "left")
                  .select("id", F.coalesce(F.col("cvid"), F.col("vid")).alias("cvid")))
    names = index.select(F.col("vid").alias("cvid"), F.col("id").alias("component"))
    return lookup_join(every, names, "cvid", "inner", heavy_keys(every, "cvid")).select("id", "component")
