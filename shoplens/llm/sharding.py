"""Byte-balanced shards by Karmarkar-Karp differencing.

Documents with equal texts stay together, so the items to divide are groups of
one size or many.  Each item starts as a partial partition with one loaded
shard.  The two partial partitions with the largest spread are combined again
and again, the heavy shards of one on the light shards of the other, until one
is left.

The groups are dealt into blocks, and a task divides each.  The blocks' partial
partitions are then combined the same way, which needs only their sums.  Both
the size and the number of blocks grow with the square root of the groups.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import store

SHARDS = 40
#: Bytes a document takes besides its text.
OVERHEAD = 16
#: Groups that a task divides at least, if there are as many.
BLOCK = 10_000


def difference(partitions: np.ndarray) -> np.ndarray:
    """Combine partial partitions (one per row, a load per column): the final shard of each load."""
    n, shards = partitions.shape
    loads = list(partitions - partitions.min(axis=1, keepdims=True))
    heap = [(-int(row.max()), i) for i, row in enumerate(loads)]
    heapq.heapify(heap)
    combined = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        up, down = (np.argsort(x, kind="stable").astype(np.int16) for x in (loads[a], -loads[b]))
        both = loads[a][up] + loads[b][down]
        loads[a] = loads[b] = None
        loads.append(both - both.min())
        combined.append((a, up, b, down))
        heapq.heappush(heap, (-int(loads[-1].max()), len(loads) - 1))
    places = np.empty((n + len(combined), shards), np.int32)
    places[-1:] = np.arange(shards)
    for node in range(len(combined) - 1, -1, -1):
        a, up, b, down = combined[node]
        places[a][up] = places[n + node]
        places[b][down] = places[n + node]
    return places[:n]


def _divided(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of every group (key, bytes)."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        single = np.zeros((len(rows), shards), np.int64)
        single[:, 0] = rows["bytes"]
        return rows.assign(bin=difference(single)[:, 0])

    n = groups.count()
    blocks = -(-n // max(BLOCK, math.isqrt(n))) or 1
    dealt = groups.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    binned = store(dealt.groupBy("block").applyInPandas(block, "key binary, bytes long, block int, bin int"), "shard-blocks")
    sums = binned.groupBy("block", "bin").agg(F.sum("bytes").alias("bytes")).toPandas()  # some per block
    numbers, at = np.unique(sums["block"].to_numpy(), return_inverse=True)
    loads = np.zeros((len(numbers), shards), np.int64)
    loads[at, sums["bin"].to_numpy()] = sums["bytes"]
    places = difference(loads)
    sums["shard"] = places[at, sums["bin"].to_numpy()] if len(sums) else []
    placed = groups.sparkSession.createDataFrame(sums[["block", "bin", "shard"]].astype("int32"), "block int, bin int, shard int")
    return binned.join(placed, ["block", "bin"]).select("key", "shard")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Divide documents into ``shards`` of near-equal bytes: doc_id, size, text_crc32, shard, slot.

    Slots number the documents of a shard from 0 without a gap.  A null text
    counts as empty.  Documents with equal texts share a shard, even if they
    alone outweigh the others.  Every row gets a place, repeated ones too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = store(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("key")), "shard-rows")
    placed = rows.join(_divided(rows.groupBy("key").agg(F.sum("size").alias("bytes")), shards), "key")
    # Rows are numbered in small parts of each shard, which start where the parts before them end.
    parts = max(1, math.isqrt(rows.count()))
    parted = store(placed.drop("key").withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts))), "shard-parts")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return (parted.withColumn("inside", inside).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).cast("long").alias("slot")))
