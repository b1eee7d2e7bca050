"""Conversations from trees of replies, formatted for training.

Every message names the one it answers.  Self-joins that double their reach
list the messages on each path from a root to a leaf, branches are ranked by
their score, and each chosen path becomes one formatted conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import checkpoint_dir

START, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Strings that steer a model in this or other common templates; a text's own get a backslash more.
CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, message_id, up) for each message on the path above each leaf; up 0: the leaf."""
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = (messages.where(F.col("parent_id") < F.col("message_id")).select("tree_id", "message_id", "parent_id")
                     .join(known, ["tree_id", "parent_id"], "left_semi").checkpoint())
    answered = jumps.select("tree_id", F.col("parent_id").alias("message_id"))
    paths = (messages.join(answered, ["tree_id", "message_id"], "left_anti")
                     .select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("up")).checkpoint())
    reach = 1
    while not jumps.isEmpty():
        higher = paths.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("parent_id").alias("message_id"), (F.col("up") + reach).alias("up"))
        paths = paths.union(higher).checkpoint()
        further = jumps.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("top"))
        jumps = jumps.join(further, ["tree_id", "parent_id"]).select(
            "tree_id", "message_id", F.col("top").alias("parent_id")).checkpoint()
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """(tree_id, leaf, n_turns, formatted, loss_spans): the best branches of each tree.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role,
    text and score.  A message without a parent, or with one that is missing or
    not older (of a smaller id), starts a tree of its own.  Branches rank by
    mean score, then by the longer path, then by the smaller leaf.  Messages with
    a null tree_id form a tree like others.  Null texts, roles and scores count
    as empty and 0.  ``loss_spans`` are the code points
    [start, end) of the texts with the role ``learned``.
    """
    checkpoint_dir(messages.sparkSession)
    # Joins never match null, but they do match structs that hold it.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))
    keys = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint()
    paths = reply_paths(keys)
    ranked = (paths.join(keys.drop("parent_id"), ["tree_id", "message_id"]).groupBy("tree_id", "leaf")
                   .agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias("length")))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("length"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select("tree_id", "leaf")
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(messages.select(
        "tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")), ["tree_id", "message_id"])
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SAYS))
    turns = turns.withColumn("head", head).withColumn("turn", F.concat("head", "text", F.lit(f"{END}\n")))
    before = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == learned, F.struct(start.alias("start"), (start + F.length("text")).alias("end")))
    parts = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "span")))
    return (turns.withColumn("span", span).groupBy("tree_id", "leaf").agg(parts.alias("parts"))
                 .select(F.col("tree_id.id").alias("tree_id"), "leaf", F.size("parts").alias("n_turns"), F.array_join("parts.turn", "").alias("formatted"),
                         F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(START) + 1, 2**30), SAYS, 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, SAYS) + len(SAYS), F.lit(2**30))).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
