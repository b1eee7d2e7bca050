"""Joins that stay balanced when a few keys carry a large share of the rows.

A placeholder device id or a popular spot can hold a third of all log rows.
Shuffling such rows by key sends all of them to one task.  ``lookup_join``
routes rows whose key is among the heaviest keys through a broadcast hash
join, performed where the rows already are, and shuffles only the rest.  The
heavy-key table is a top-k result, so its size is bounded by ``max_keys``
whatever the data size; the lookup rows for those keys are at most one per key.
Rows without a key match nothing and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_HEAVY_KEYS = 10_000
DEFAULT_MIN_HEAVY_ROWS = 100_000


def heavy_keys(df: DataFrame, key: str, max_keys: int = DEFAULT_MAX_HEAVY_KEYS,
               min_rows: int = DEFAULT_MIN_HEAVY_ROWS) -> DataFrame:
    """The (at most ``max_keys``) most frequent non-NULL keys with ``min_rows`` rows or more.

    The count is a partial aggregation (combined in each task before the
    shuffle), so the heavy keys themselves never concentrate in one task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") >= min_rows)
                  .orderBy(F.col("_rows").desc(), F.col(key))
                  .limit(max_keys)
                  .select(key))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan's output, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, at_least: int = 0) -> bool:
    """Whether the estimated size is under the session's broadcast threshold, or ``at_least`` if that is more.

    A session that turns broadcasts off gets none.
    """
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return limit > 0 and estimated_bytes(df) <= max(limit, at_least)


def shuffle_join(facts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """The join by shuffle; rows without a key match nothing and are spread over all tasks."""
    if how == "inner":
        return facts.join(lookup, key, how)
    spread = F.when(F.col(key).isNull(), F.spark_partition_id() + 1).otherwise(0)
    return (facts.withColumn("_spread", spread)
                 .join(lookup.withColumn("_spread", F.lit(0)), [key, "_spread"], how).drop("_spread"))


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                heavy: DataFrame | None = None, broadcast_bytes: int = 0) -> DataFrame:
    """Join each fact row to the (at most one) lookup row of its key.

    ``lookup`` must be unique per key.  When the optimizer estimates it below
    the broadcast threshold, or ``broadcast_bytes`` for wide facts that cost
    more to shuffle, it is broadcast and nothing else is needed.
    Otherwise ``heavy`` is a bounded key table,
    e.g. from :func:`heavy_keys`; its keys (at most ``max_keys`` of them) are
    resolved once, and rows with those keys join map-side against a
    broadcast of their lookup rows, never entering the shuffle.  All other
    rows take a normal shuffle join, which adaptive execution may still turn
    into a broadcast when the lookup side proves small.  With no heavy key
    the plan is just that join.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    if fits_broadcast(lookup, broadcast_bytes):
        # Every row joins where it is; skew cannot arise, so no heavy keys are needed.
        return facts.join(F.broadcast(lookup), key, how)
    if heavy is None:
        return shuffle_join(facts, lookup, key, how)
    keys = heavy.select(key).distinct().collect()
    if not keys:
        return shuffle_join(facts, lookup, key, how)
    spark = facts.sparkSession
    hot = F.broadcast(spark.createDataFrame(keys, facts.select(key).schema))
    hot_lookup = F.broadcast(lookup.join(hot, key, "left_semi"))
    hot_part = facts.join(hot, key, "left_semi").join(hot_lookup, key, how)
    cold_part = shuffle_join(facts.join(hot, key, "left_anti"), lookup, key, how)
    return hot_part.unionByName(cold_part)


def _split_heavy(df: DataFrame, key: str, heavy: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of all other keys, and those of the heavy ones (``None`` without any)."""
    keys = heavy.collect()
    if not keys:
        return df, None
    hot = F.broadcast(df.sparkSession.createDataFrame(keys, heavy.schema))
    return df.join(hot, key, "left_anti"), df.join(hot, key, "left_semi")


def with_smallest(df: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add to each row the smallest of each of ``values`` among the rows of its key.

    Rows are shuffled once.  Keys may be long strings, so heavy ones are told
    by a hash; their minimum is combined inside each task and broadcast.
    """
    coded = df.withColumn("_code", F.xxhash64(key))
    rest, hot = _split_heavy(coded, "_code", heavy_keys(coded, "_code"))
    same_key = Window.partitionBy(key)
    out = rest.withColumns({name: F.min(value).over(same_key) for name, value in values.items()})
    if hot is not None:
        least = hot.groupBy(key).agg(*[F.min(value).alias(name) for name, value in values.items()])
        out = out.unionByName(hot.join(F.broadcast(least), key))
    return out.drop("_code")


def by_key(df: DataFrame, key: str, heavy: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summarise`` all rows, where it groups by ``key`` and maybe more columns.

    Rows meet by key once, and every grouping then works where they are.  Only
    rows of ``heavy`` keys are combined inside tasks before each shuffle.
    """
    rest, hot = _split_heavy(df, key, heavy)
    out = summarise(rest.repartition(key))
    return out if hot is None else out.unionByName(summarise(hot))
