"""Top-k reports with ties, without a global sort or a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import checkpoint_dir


def top_k_with_ties(df: DataFrame, score: str, k: int, rank_column: str = "rank") -> DataFrame:
    """Rows whose ``score`` is among the ``k`` highest, ties at the cut included.

    ``rank`` = 1 + number of rows with a strictly higher score.  The cut is
    found with a bounded top-k (each task keeps at most ``k`` rows), and the
    ranks come from the at most ``k`` distinct scores that survive, so no
    step gathers an unbounded set in one place.  The scores are computed once
    and kept for both steps.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    cut_row = df.select(score).orderBy(F.col(score).desc()).limit(k).agg(F.min(score).alias("cut")).first()
    if cut_row is None or cut_row["cut"] is None:
        return df.withColumn(rank_column, F.lit(None).cast("int")).limit(0)
    kept = df.where(F.col(score) >= F.lit(cut_row["cut"]))
    # At most k distinct scores reach the cut, so this table is small by construction.
    levels = kept.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(score, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias(rank_column))
    return kept.join(F.broadcast(ranks), score)
