"""Audience profiles maintained incrementally as records stream in.

The state is a forest.  ``labels`` gives each id the person it was first
counted to, and ``merges`` tells which persons later became part of another;
``names`` and ``tags`` hold what each batch added to a person.  A micro-batch
only runs connected components on a small graph: its own id sets plus one edge
from each of its ids to that id's present person.  It writes its new ids, the
merges it caused and its own names and tags, never those of earlier batches.
Readers follow the merges and sum up.

Each micro-batch writes to a new folder named by its epoch and marks it
committed last; a replayed epoch that already committed is skipped, so a
restart never counts a record twice.  Now and then all folders are summed up
in one, so that neither the merges nor the number of files grow without end.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.functions import ids as I
from audience_engine.functions.dates import utc_day
from audience_engine.functions.tags import format_weighted_tags
from audience_engine.operators import identity as ID
from audience_engine.operators.graph import connected_components
from audience_engine.operators.skew import by_key, fits_broadcast, heavy_keys, with_smallest
from audience_engine.operators.tagging import TAG_COLUMNS, record_tags, with_area_column
from audience_engine.sources.tables import _fs, list_children, log_records, path_exists
from audience_engine.streaming.jobs import _start
from audience_engine.streaming.source import check_batch_files, log_stream

COMMITTED = "_COMMITTED"
STATE = {
    "labels": "id string, component string",
    "merges": "old string, new string",
    "names": "component string, o struct<r: int, value: string, kind: string>",
    "tags": "component string, tag string, weight double",
}


def _remap(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``component`` by its present person where it was merged.

    ``mapping`` has one row per merge since the state was last summed up; it
    is broadcast when its estimated size allows, and shuffled otherwise.
    """
    m = mapping.select(F.col("old").alias("component"), F.col("new"))
    if fits_broadcast(m):
        m = F.broadcast(m)
    return (df.join(m, "component", "left")
              .withColumn("component", F.coalesce(F.col("new"), F.col("component"))).drop("new"))


class ProfileState:
    """State folders below ``root``: ``e=<epoch>-<attempt>`` for a batch, ``c=<epoch>-<attempt>`` for all up to it.

    After ``sum_up_every`` batches all folders are summed up in one.
    """

    def __init__(self, spark: SparkSession, root: str, sum_up_every: int = 24):
        self.spark = spark
        self.root = root
        self.sum_up_every = sum_up_every

    def _committed(self) -> list[tuple[int, str]]:
        """(epoch, folder) of the newest summed-up state and of every batch after it."""
        found = {"c": [], "e": []}
        for name in list_children(self.spark, self.root):
            if name[:2] in ("c=", "e=") and path_exists(self.spark, os.path.join(self.root, name, COMMITTED)):
                found[name[0]].append((int(name[2:].split("-")[0]), name))
        whole = sorted(found["c"])[-1:]
        return whole + sorted(x for x in found["e"] if not whole or x[0] > whole[0][0])

    def has_epoch(self, epoch: int) -> bool:
        return any(e == epoch or name.startswith("c=") and epoch < e for e, name in self._committed())

    def table(self, name: str) -> DataFrame:
        """All committed rows of one part of the state."""
        folders = [os.path.join(self.root, folder, name) for _, folder in self._committed()]
        if not folders:
            return self.spark.createDataFrame([], STATE[name])
        return self.spark.read.schema(STATE[name]).parquet(*folders)

    def merged(self) -> DataFrame:
        """(old, new): the present person of everyone who was merged.

        A person is named by their smallest id, so the smallest name of those
        that merges connect is the present one.
        """
        merges = self.table("merges")
        if merges.isEmpty():
            return merges
        found = connected_components(merges, src="old", dst="new").checkpoint()
        return found.select(F.col("id").alias("old"), F.col("component").alias("new")).where("old != new")

    def commit(self, epoch: int, kind: str = "e", **tables: DataFrame) -> None:
        folder = os.path.join(self.root, f"{kind}={epoch:010d}-{uuid.uuid4().hex[:8]}")
        for name in STATE:
            tables[name].write.parquet(os.path.join(folder, name))
        fs, marker = _fs(self.spark, os.path.join(folder, COMMITTED))
        fs.create(marker, False).close()

    def people(self) -> tuple[DataFrame, DataFrame]:
        """(component, o) and (component, tag, weight): each present person's name and summed tags."""
        merged = self.merged()
        names = _remap(self.table("names"), merged).groupBy("component").agg(F.min("o").alias("o"))
        tags = _remap(self.table("tags"), merged).groupBy("component", "tag").agg(F.sum("weight").alias("weight"))
        return names, tags

    def sum_up(self) -> None:
        """Write the whole state anew as one folder without merges."""
        epoch = self._committed()[-1][0]
        names, tags = self.people()
        self.commit(epoch, "c", labels=_remap(self.table("labels"), self.merged()).select("id", "component"),
                    merges=self.spark.createDataFrame([], STATE["merges"]), names=names, tags=tags)


def apply_batch(spark: SparkSession, state: ProfileState, epoch: int, records: DataFrame,
                area_dict: DataFrame | None) -> None:
    """Fold one micro-batch of unique records into the profile state."""
    if state.has_epoch(epoch):
        return
    base = with_area_column(records, area_dict)
    units = ID.numbered(base.select(I.id_pairs().alias("ids"), record_tags().alias("tags")).where(F.size("ids") > 0))
    members = units.select("unit", F.explode(F.array_distinct("ids.value")).alias("id"))
    batch_ids = members.select("id").distinct()
    known = _remap(state.table("labels").join(batch_ids, "id"), state.merged()).checkpoint()
    # A known person joins in as a unit of their name and their ids in this batch.
    persons = known.select("component").distinct().withColumn("unit", -1 - F.monotonically_increasing_id()).checkpoint()
    held = persons.join(known, "component").select("unit", "id").unionByName(
        persons.select("unit", F.col("component").alias("id"))).distinct()
    ids, people = ID.people_of(members.unionByName(held))
    ids = with_smallest(ids, "person", component=F.col("id")).checkpoint()
    names_of = ids.where("id = component").select("person", "component")

    def summed(rows: DataFrame) -> DataFrame:
        named = rows.groupBy("person").agg(F.min("name").alias("o"))
        tags = (rows.select("person", F.explode("tags").alias("tag"))
                    .groupBy("person", "tag").agg(F.count(F.lit(1)).cast("double").alias("weight"))
                    .groupBy("person").agg(F.collect_list(F.struct("tag", "weight")).alias("tags")))
        return named.join(tags, "person", "left")

    rows = units.select("unit", ID.best_id("ids").alias("name"), "tags").join(people, "unit").drop("unit")
    added = by_key(rows, "person", heavy_keys(people, "person"), summed).join(names_of, "person").checkpoint()
    names = added.select("component", F.struct("o.r", "o.value", "o.kind").alias("o"))
    tags = added.select("component", F.inline("tags"))
    merges = (ids.join(persons.select(F.col("component").alias("id")), "id")
                 .select(F.col("id").alias("old"), F.col("component").alias("new")).where("old != new"))
    labels = (ids.join(known.select("id"), "id", "left_anti").join(batch_ids, "id", "left_semi")
                 .select("id", "component"))
    state.commit(epoch, labels=labels, merges=merges, names=names, tags=tags)
    if len(state._committed()) > state.sum_up_every:
        state.sum_up()


def unseen_records(batch: DataFrame, seen_dir: str, epoch: int) -> DataFrame:
    """The batch's records that no earlier batch held, each once, however late they are.

    Ids are stored with their batch, so a replayed batch finds the same
    records.  Copies share their event time; only the batch's days are read.
    """
    spark = batch.sparkSession
    columns = ("ts", *TAG_COLUMNS, *I.ID_COLUMNS)
    records = log_records(batch, [c for c in columns if c in batch.columns]).withColumn("_day", utc_day("ts"))
    if path_exists(spark, seen_dir):
        days = [r["_day"] for r in records.select("_day").distinct().collect()]
        seen = spark.read.schema("log_id long, epoch long, _day date").parquet(seen_dir)
        earlier = seen.where((F.col("epoch") < epoch) & F.col("_day").isin(days))
        records = records.join(earlier.select("_day", "log_id"), ["_day", "log_id"], "left_anti")
    records = records.checkpoint()
    records.select("log_id", "_day").write.mode("overwrite").partitionBy("_day").parquet(f"{seen_dir}/epoch={epoch}")
    return records.drop("_day")


def profiles_of(state: ProfileState) -> DataFrame:
    """(mainId, "tag:weight,...") per person, of all committed batches."""
    names, tags = state.people()
    arrays = tags.groupBy("component").agg(F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("t"))
    return (names.join(arrays, "component", "left")
                 .select(F.col("o.value").alias("mainId"),
                         F.coalesce(format_weighted_tags(F.col("t")), F.lit("")).alias("tags")))


def start_profile_refresh(spark: SparkSession, source_dir: str, area_dict: DataFrame | None, state_root: str,
                          checkpoint: str, max_files_per_trigger: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Fold arriving records into the profile state below ``state_root``, one epoch per micro-batch."""
    state = ProfileState(spark, state_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        if not state.has_epoch(epoch):
            apply_batch(spark, state, epoch, unseen_records(check_batch_files(batch), f"{state_root}/_seen", epoch), area_dict)

    return _start(log_stream(spark, source_dir, max_files_per_trigger), checkpoint, handle, available_now=available_now)
