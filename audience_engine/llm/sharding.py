"""Consistent-hash sharding with bounded loads.

Every shard owns many places on a hash ring.  A row belongs to the next place
clockwise of its own hash; rows that find their shard full continue clockwise
to the next one with room.  Shard sizes are therefore guaranteed, and a change
of the shard count moves few rows.

The ring is divided into a fixed number of cells.  Spark counts the rows of
each cell, the driver deals these counts (never rows) to shards, and the
resulting rank ranges go back as a table of bounded size.
"""

from __future__ import annotations

import json
from collections import deque
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import checkpoint_dir

CELLS = 1 << 14
PLACES = 64
CHUNK = 10_000


def ring_owners(shards: int, places: int = PLACES, cells: int = CELLS) -> list[int]:
    """The shard that owns each cell: that of the next place clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for place in range(places):
            digest = blake2b(f"{shard}/{place}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % cells, shard)
    owners, owner = [0] * cells, at[min(at)]
    for cell in reversed(range(cells)):
        owner = owners[cell] = at.get(cell, owner)
    return owners


def deal_cells(counts: dict[int, int], shards: int, slack: float = 0.0, places: int = PLACES,
               cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """(cell, from rank, to rank, shard, first slot) for all rows counted by cell.

    Without slack, shard sizes differ by one row at most.  ``slack`` 0.1 lets a
    shard hold a tenth more than its share, so that fewer rows overflow.
    """
    total, owners = sum(counts.values()), ring_owners(shards, places, cells)
    share, extra = divmod(total, shards)
    room = [int((share + (s < extra)) * (1 + slack)) for s in range(shards)]
    used, ranges, moving = [0] * shards, [], deque()

    def put(cell: int, start: int, stop: int, shard: int) -> int:
        """Place what fits; return the rank from which rows are left over."""
        end = min(stop, start + room[shard] - used[shard])
        if end > start:
            ranges.append((cell, start, end, shard, used[shard]))
            used[shard] += end - start
        return end

    left = {cell: put(cell, 0, n, owners[cell]) for cell, n in sorted(counts.items())}
    for lap in range(2):
        for cell in range(cells):
            if not lap and left.get(cell, 0) < counts.get(cell, 0):
                moving.append((cell, left[cell], counts[cell]))
            while moving and used[owners[cell]] < room[owners[cell]]:
                origin, start, stop = moving.popleft()
                start = put(origin, start, stop, owners[cell])
                if start < stop:
                    moving.appendleft((origin, start, stop))
    return ranges


def shard_rows(rows: DataFrame, keys: list[str], shards: int, slack: float = 0.0) -> DataFrame:
    """Give each row a ``shard`` and its gapless ``slot`` there; keeps the key columns.

    Rows are placed by the hash of all ``keys``.  Null keys are ordinary values;
    repeated rows count each and may fall into neighbouring shards.  An empty
    table gives an empty result.  Repeated rows are counted before the shuffle,
    so that one value in many rows is no burden to a task.  Keys may have any name
    but ``shard`` and ``slot``.
    """
    checkpoint_dir(rows.sparkSession)
    named, keys = keys, [f"key{k}" for k in range(len(keys))]
    rows = rows.select(*[F.col(name).alias(key) for name, key in zip(named, keys)])
    place = F.shiftrightunsigned(F.xxhash64(*keys), 64 - CELLS.bit_length() + 1).cast("int")
    counted = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                   .withColumn("__cell", place).checkpoint())
    counts = {r["__cell"]: r["n"] for r in counted.groupBy("__cell").agg(F.sum("__n").alias("n")).collect()}
    ranges = [dict(zip(("cell", "start", "stop", "shard", "slot"), r)) for r in deal_cells(counts, shards, slack)]
    plan = (rows.sparkSession.range(1)
                .select(F.inline(F.from_json(F.lit(json.dumps(ranges)),
                                             "array<struct<cell:int,start:long,stop:long,shard:int,slot:long>>"))))
    upto = F.sum("__n").over(Window.partitionBy("__cell").orderBy(F.xxhash64(*keys), *keys)
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("__upto", upto).withColumn("__from", upto - F.col("__n"))
    pieces = (ranked.join(F.broadcast(plan), (F.col("__cell") == F.col("cell"))
                          & (F.col("__from") < F.col("stop")) & (F.col("__upto") > F.col("start")))
                    .withColumn("first", F.greatest("__from", "start"))
                    .withColumn("end", F.least("__upto", "stop")))
    parts = pieces.withColumn("part", F.explode(F.expr(f"sequence(first, end - 1, {CHUNK}L)")))
    each = F.explode(F.expr(f"sequence(part, least(end, part + {CHUNK}L) - 1)"))
    return (parts.withColumn("rank", each)
                 .select(*[F.col(key).alias(name) for name, key in zip(named, keys)], "shard", (F.col("slot") + F.col("rank") - F.col("start")).alias("slot")))
