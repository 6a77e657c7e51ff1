"""Dense, ordered surrogate keys without a global sort in one task.

Rows are range-partitioned on the ordering columns (Spark samples the keys
to pick balanced boundaries), sorted within each partition, and numbered by
position.  A hash of the row is added as a last ordering column so that a
run of equal keys, however long, can still be split between partitions.
Partition sizes (one small row per partition) give each partition its
offset, and ``id = start + offset + position``.

The numbered rows are checkpointed to the shared checkpoint folder before
they are counted and joined, so the partition boundaries, which come from a
random sample, are computed once and cannot differ between the two uses or
after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.store import shared_work_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    start: int | Column = 1,
    id_col: str = "event_id",
) -> DataFrame:
    """Add ``id_col``: exactly ``start .. start + n - 1``, increasing with ``order_by``.

    Rows tied on ``order_by`` take their ids in an arbitrary but fixed order.
    """
    shared_work_dir(df.sparkSession)  # make sure a reliable checkpoint folder is set
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    keys = list(order_by) + [F.col("_tie")]
    ranged = (df.withColumn("_tie", tie)
              .repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    out = numbered.withColumn(id_col, (start_col + F.col("_offset") + pos).cast("long"))
    return out.drop("_tie", "_mid", "_part", "_offset")
