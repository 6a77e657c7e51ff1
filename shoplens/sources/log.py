"""Writing the event log: appends, reloads and the date-partitioned layout.

A log is one or more Parquet folders read together (``read_events``): the
loaded backfill plus the folder appends go to.  Appended files are never
rewritten, so readers of earlier files are not disturbed.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.cleaning import floor_to_seconds, utc_date
from shoplens.operators.ids import assign_ids


def producer_order() -> list[Column]:
    """Arrival order of producer rows: send time, then event time with missing times first."""
    return [F.col("sent_at").asc_nulls_first(), F.col("event_time").asc_nulls_first()]


def next_event_id(log: DataFrame) -> int:
    """One above the largest ``event_id`` in the log (1 for an empty log)."""
    return (log.agg(F.max("event_id")).first()[0] or 0) + 1


def assign_event_ids(batches: DataFrame, start: int | Column = 1) -> DataFrame:
    """Producer rows with ``event_id`` numbered from ``start`` in (sent_at, event_time) order."""
    cols = batches.columns
    return assign_ids(batches, producer_order(), start).select("event_id", *cols)


def to_log_rows(batches_with_ids: DataFrame) -> DataFrame:
    """Producer rows in the log's schema with the log's defaults; ingested_at is the send time."""
    return batches_with_ids.select(
        "event_id",
        *S.PRODUCER_COLUMNS[:6],
        F.lit(S.DEFAULT_CURRENCY).alias("currency"),
        *S.PRODUCER_COLUMNS[6:],
        F.lit(None).cast("string").alias("experiment_id"),
        F.lit(None).cast("string").alias("payload"),
        F.col("sent_at").alias("ingested_at"),
    ).select(*S.RAW_COLUMNS)


def rejected_rows(batches: DataFrame) -> DataFrame:
    """Producer rows the log refuses: no event time."""
    return batches.where(F.col("event_time").isNull())


def prepare_append(batches: DataFrame, start: int) -> DataFrame:
    """Log rows for every producer row with an event time, numbered from ``start``."""
    accepted = batches.where(F.col("event_time").isNotNull())
    return to_log_rows(assign_event_ids(accepted, start))


def append_events(batches: DataFrame, log: DataFrame, append_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Append producer batches to the log folder ``append_dir``; returns the rows appended.

    Rows without an event time are not appended; when ``rejects_dir`` is
    given they are written there for inspection.
    """
    rows = prepare_append(batches, next_event_id(log))
    rows.write.mode("append").parquet(append_dir)
    if rejects_dir is not None:
        rejected_rows(batches).write.mode("append").parquet(rejects_dir)
    return rows


def first_arrivals(batches: DataFrame, stored_batch_ids: DataFrame | None = None) -> DataFrame:
    """Rows of each batch id's first arrival, leaving out batch ids already stored.

    A retry repeats the rows of its batch, and a batch may itself hold equal
    rows.  Most rows are unlike all others, so the most common number of
    copies (the smallest if tied) is how often the batch arrived, and every
    row is kept as often as one arrival holds it.
    """
    fresh = batches
    if stored_batch_ids is not None:
        fresh = fresh.join(stored_batch_ids.select("batch_id"), "batch_id", "left_anti")
    counted = fresh.groupBy(*fresh.columns).agg(F.count(F.lit(1)).alias("_copies"))
    arrivals = counted.groupBy("batch_id").agg(F.mode("_copies", deterministic=True).alias("_arrivals"))
    once = counted.join(arrivals, "batch_id").withColumn("_copies", F.ceil(F.col("_copies") / F.col("_arrivals")))
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*fresh.columns)


def reload_events(backfill: DataFrame, path: str) -> DataFrame:
    """Empty the log at ``path`` and load ``backfill`` in its place (a versioned replace)."""
    from shoplens.sources.store import overwrite_table, read_table

    overwrite_table(backfill.select(*S.RAW_COLUMNS), path)
    return read_table(backfill.sparkSession, path, S.RAW_EVENTS)


def layout_events(raw: DataFrame, path: str) -> None:
    """Rewrite the log partitioned by UTC ``event_date``, files sorted by user and time.

    Range partitioning on ``(event_date, user_id, event_time)`` gives each
    task a contiguous slice, so each date gets a few large sorted files and a
    user with a huge share of the rows is split by time across tasks.
    """
    keyed = raw.withColumn("event_date", utc_date("event_time"))
    # The number of ranges follows spark.sql.shuffle.partitions; adaptive
    # execution merges ranges that turn out small.
    (keyed.repartitionByRange("event_date", "user_id", "event_time")
     .sortWithinPartitions("event_date", "user_id", "event_time")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))


class Lookup(NamedTuple):
    """Events in a range of event time, the end excluded, and of one user or one name if given.  Times have a zone."""

    name: str
    start: dt.datetime
    end: dt.datetime
    user_id: int | None = None
    event_name: str | None = None


def index_events(raw: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write the log so that lookups by time, by user and time, and by name and time read little of it.

    Events lie in folders by date, each file holding a span of time.  In a file
    they are sorted by hour, then by name, so that the bounds stored with every
    row group leave out other times and names.  Users are spread over all
    files; a Bloom filter in each row group tells which ones it may hold.
    """
    keyed = (raw.withColumn("event_date", utc_date("event_time")).repartitionByRange("event_date", "event_time")
             .sortWithinPartitions("event_date", floor_to_seconds("event_time", 3600), "event_name", "event_time"))
    writer = (keyed.write.mode("overwrite").partitionBy("event_date").option("parquet.block.size", row_group_bytes)
              .option("parquet.bloom.filter.enabled#user_id", "true").option("parquet.bloom.filter.adaptive.enabled", "true"))
    settings, kind = raw.sparkSession.conf, "spark.sql.parquet.outputTimestampType"
    before = settings.get(kind)
    settings.set(kind, "TIMESTAMP_MICROS")  # no bounds are stored for times of the older INT96 type
    try:
        writer.parquet(path)
    finally:
        settings.set(kind, before)


def find_events(indexed: DataFrame, lookup: Lookup) -> DataFrame:
    """The raw events that a lookup finds in a log written by ``index_events``, under the lookup's name.

    Names are compared as stored, so case and spaces matter.
    """
    start, end = (t.astimezone(dt.timezone.utc) for t in lookup[1:3])
    found = indexed.where(F.col("event_date").between(start.date(), end.date()) & (F.col("event_time") >= start) & (F.col("event_time") < end))
    if lookup.user_id is not None:
        found = found.where(F.col("user_id") == lookup.user_id)
    if lookup.event_name is not None:
        found = found.where(F.col("event_name") == lookup.event_name)
    return found.select(F.lit(lookup.name).alias("lookup"), *S.RAW_COLUMNS)
