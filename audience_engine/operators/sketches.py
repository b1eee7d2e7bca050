"""Approximate answers with stated error, from mergeable sketches.

* distinct counts: Apache DataSketches HLL sketches (``hll_sketch_agg``),
  exact for small sets and about 0.8% relative error at lgK = 14;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* frequent items: Apache DataSketches frequent-items sketches (``approx_top_k``).

All of them aggregate inside each task first and shuffle only sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
# Exact up to 65,536 distinct values; beyond, an overlap's standard error is 0.4% of sqrt(overlap * union).
THETA_LG_K = 16


def approx_distinct(df: DataFrame, dims: Sequence[str], column: str, name: str,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group (0 when none)."""
    return (df.groupBy(*dims)
              .agg(F.hll_sketch_agg(F.col(column), lg_k).alias("_s"))
              .select(*dims, F.hll_sketch_estimate("_s").cast("double").alias(name)))


def distinct_sketches(df: DataFrame, dims: Sequence[str], column: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """The HLL sketch per group, to store and union later (e.g. segment sizes)."""
    return df.groupBy(*dims).agg(F.hll_sketch_agg(F.col(column), lg_k).alias("sketch"))


def overlap_sketches(df: DataFrame, item: str, member: str, lg_k: int = THETA_LG_K) -> DataFrame:
    """(item, sketch): a theta sketch of each item's members, to store and intersect later."""
    return df.groupBy(F.col(item).alias("item")).agg(F.theta_sketch_agg(member, lg_k).alias("sketch"))


def approx_overlap(sketches: DataFrame, sets: DataFrame, column: str, name: str) -> DataFrame:
    """For each array of items in ``column``: the estimated number of members that all items share.

    Repeated items and their order make no difference.  An item without a
    sketch has no members, so its sets get 0.
    """
    wanted = sets.select(F.array_sort(F.array_distinct(column)).alias(column)).distinct()
    found = wanted.select(column, F.explode(column).alias("item")).join(sketches, "item", "left")
    shared = F.theta_sketch_estimate(F.theta_intersection_agg("sketch"))
    return found.groupBy(column).agg(F.when(F.count("sketch") == F.size(column), shared).otherwise(0).cast("double").alias(name))


def approx_quantiles(df: DataFrame, dims: Sequence[str], column: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quantiles per group with rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    out = df.groupBy(*dims).agg(q.alias("_q"))
    return out.select(*dims, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_top_items(rows: DataFrame, column: str, min_share: float = 0.0075, tracked: int = 200_000) -> DataFrame:
    """Items held by at least ``min_share`` of the rows, with estimated row counts, in one pass.

    ``column`` is an array of distinct items per row.  A frequent-items sketch
    that tracks ``tracked`` items is off by less than 3.5 / ``tracked`` of all
    items: at the default by under 0.05% of the rows while these hold 28 items
    or fewer on average.
    """
    each = rows.select(F.posexplode_outer(column).alias("at", "item"))
    top = F.expr(f"approx_top_k(item, 10000, {tracked}) FILTER (WHERE item IS NOT NULL)")
    found = each.agg(F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("rows"), top.alias("top"))
    return (found.select("rows", F.inline("top"))
                 .where(F.col("count") >= F.lit(min_share) * F.col("rows"))
                 .select(F.col("item").alias(column), F.col("count").cast("double").alias("est_records")))
