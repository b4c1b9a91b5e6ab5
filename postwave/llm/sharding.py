"""Shards of near equal byte size, with equal texts kept together.

Each task places its share of the groups by Karmarkar-Karp differencing: the
two partial partitions with the largest spread are combined, the fullest shard
of one with the emptiest of the other, until one is left.  The tasks' results
are partial partitions too, a few numbers each, and are combined the same way.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["_hash", "_crc", "_size"]
# Groups that a task places at once, to bound its memory.
GROUPS = 50_000


def difference(partitions: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions, each a list of shard sizes, into one.

    Returns for each partition the final shard of each of its shards, and the
    final sizes.
    """
    k = len(partitions[0])
    # A shard of a combined partition is a chain of the given shards it holds.
    head = list(range(len(partitions) * k))
    after, tail = [-1] * len(head), head[:]
    heap = []
    for p, sizes in enumerate(partitions):
        shards = sorted(((s, p * k + i) for i, s in enumerate(sizes)), reverse=True)
        heap.append((shards[-1][0] - shards[0][0], p, shards))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, p, one = heapq.heappop(heap)
        _, _, two = heap[0]
        both = []
        for (a, i), (b, j) in zip(one, reversed(two), strict=True):
            after[tail[i]], tail[i] = j, tail[j]
            both.append((a + b, i))
        both.sort(reverse=True)
        heapq.heapreplace(heap, (both[-1][0] - both[0][0], p, both))
    place = [[0] * k for _ in partitions]
    for shard, (_, i) in enumerate(heap[0][2]):
        while i >= 0:
            place[i // k][i % k] = shard
            i = after[i]
    return place, [size for size, _ in heap[0][2]]


def _place_groups(shards: int):
    """Place all groups of a task, the largest first, some at a time on top of what is placed already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([("_bytes", "descending"), *[(c, "ascending") for c in KEY]])
        size, part, sums = table["_bytes"].to_numpy(), np.zeros(len(table), np.int32), [0] * shards
        for at in range(0, len(size), GROUPS):
            place, sums = difference([sums, *[[int(n)] + [0] * (shards - 1) for n in size[at : at + GROUPS]]])
            part[:at] = np.array(place[0], np.int32)[part[:at]]
            part[at : at + GROUPS] = [p[0] for p in place[1:]]
        yield from table.append_column("_part", pa.array(part)).to_batches()
    return run


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more, as for a line break."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_of_texts(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """The documents with all their columns and a column ``shard`` from 0 to ``shards - 1``.

    Documents with equal texts share a shard; null texts count as empty.  The
    shards' sizes differ by little unless one such group is larger than a
    shard should be.  An existing column ``shard`` is replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    raw = F.coalesce(F.col("_text"), F.lit(""))
    # The documents travel as one column, so that theirs can have any names.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]).alias("doc")
    keyed = docs.select(whole, F.col(text).alias("_text")).withColumns({"_hash": F.xxhash64(raw), "_crc": F.crc32(F.encode(raw, "UTF-8")), "_size": text_size(raw)}).drop("_text")
    groups = keyed.groupBy(*KEY).agg(F.sum("_size").alias("_bytes"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = groups.repartition(tasks, *KEY)
    schema = "_hash long, _crc long, _size long, _bytes long, _part int"
    placed = spread.mapInArrow(_place_groups(shards), schema).withColumn("_task", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy("_task", "_part").agg(F.sum("_bytes").alias("n")).collect()
    order = sorted({r["_task"] for r in sums})
    sizes = {(r["_task"], r["_part"]): r["n"] for r in sums}
    final = difference([[sizes.get((t, p), 0) for p in range(shards)] for t in order])[0] if order else []
    names = [(t, p, final[i][p]) for i, t in enumerate(order) for p in range(shards)]
    by_part = spark.createDataFrame(names, "_task int, _part int, shard int")
    by_text = placed.join(F.broadcast(by_part), ["_task", "_part"]).select(*KEY, "shard")
    return keyed.join(by_text, KEY).select("doc.*", "shard")


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, which counts the rows of each ``shard`` from 0 without gaps.

    Rows are counted per task and shard first, so no task sees a whole shard.
    An existing column ``slot`` is replaced.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() != "slot"]).alias("doc")
    stable = rows.select(whole, "shard").withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)).checkpoint()
    counts = stable.groupBy("shard", "_task").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_task")) - F.col("count")
    own = F.row_number().over(Window.partitionBy("shard", "_task").orderBy("_at"))
    return stable.withColumn("_own", own).join(counts.select("shard", "_task", before.alias("_before")), ["shard", "_task"]).withColumn(
        "slot", F.col("_before") + F.col("_own") - 1).select("doc.*", "slot")
