"""Keeping the staged layer and the marts current without rebuilding them.

* ``merge_staged`` folds newly appended events into a stored staged table
  partitioned by ``event_date``: only the dates the new rows touch are read,
  and new events are added to them without rewriting what is there.
* ``publish_staged_view`` registers staging as a view over the log's folders,
  and ``refresh_staged_view`` makes it see rows appended since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.operators.ticks import DEFECTS
from shoplens.plans.staging import EVENT_KEY, stage_events, with_key_columns
from shoplens.sources import store
from shoplens.sources.events import read_events

_REPLACING = "-replacing"  # dates on their way into a staged table lie beside it, under this suffix


def merge_staged(new_raw: DataFrame, path: str) -> DataFrame:
    """Merge new raw log rows into the staged table at ``path``; returns the dates they touch.

    Per event key the earliest-ingested row wins; a stored row wins ties,
    since appended rows always carry larger event ids.  Rows with new keys
    are added as new files.  A date is rewritten only where a new copy was
    ingested before the stored one.  Merging the same rows again, after a
    crash at any point, changes nothing more.
    """
    spark = new_raw.sparkSession
    finish_replacing(spark, path)
    key = ["event_date", *EVENT_KEY]
    new = with_key_columns(stage_events(new_raw))
    stored = with_key_columns(read_staged_table(spark, path))
    touched = stored.join(F.broadcast(new.select("event_date").distinct()), "event_date", "left_semi")  # a row per day
    known = touched.select(*key, F.col("ingested_at").alias("_stored_at"))
    new = new.join(known, key, "left").checkpoint(eager=True)  # as large as the new rows

    earlier = new.where(F.col("ingested_at") < F.col("_stored_at"))
    dates = earlier.select("event_date").distinct()
    if not dates.isEmpty():
        rest = stored.join(F.broadcast(dates), "event_date", "left_semi").join(earlier.select(*key), key, "left_anti")
        store.overwrite_table(rest.select(*S.STAGED_COLUMNS).unionByName(earlier.select(*S.STAGED_COLUMNS)),
                              f"{path}{_REPLACING}")
        finish_replacing(spark, path)
    added = new.where(F.col("_stored_at").isNull()).select(*S.STAGED_COLUMNS)
    added.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)
    return new.select("event_date").distinct()


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Put prepared dates in place of the stored ones.

    They are stored beside the table until they are in place, so a crash in
    between loses no row: the next merge calls this first.
    """
    prepared = f"{path}{_REPLACING}"
    if store.table_exists(spark, prepared):
        rows = store.read_table(spark, prepared, S.STAGED_EVENTS)
        if not rows.isEmpty():
            store.replace_partitions(rows, path, "event_date")
            store.overwrite_table(rows.limit(0), prepared)


def count_defects(spark: SparkSession, staged_path: str, path: str, dates: DataFrame | None = None) -> None:
    """Keep the defects of a staged table counted by load time, for ``dates`` only or for all.

    The counts of a date replace those stored for it, so counting again after
    a crash changes nothing.  A date without defects has a row of zeros.
    """
    staged = read_staged_table(spark, staged_path)
    if dates is not None:
        staged = staged.join(F.broadcast(dates), "event_date", "left_semi")
    found = {name: F.coalesce(defect().cast("long"), F.lit(0)) for name, defect in DEFECTS.items()}
    loaded = F.when(sum(found.values(), F.lit(0)) > 0, F.unix_micros("ingested_at"))
    counted = staged.groupBy("event_date", loaded.alias("at")).agg(*[F.sum(count).alias(name) for name, count in found.items()])
    store.replace_partitions(counted, path, "event_date")


def read_defects(spark: SparkSession, path: str) -> DataFrame:
    """Defects by load time, as ``count_defects`` stores them."""
    counters = ", ".join(f"{name} long" for name in DEFECTS)
    return spark.read.schema(f"at long, {counters}, event_date date").parquet(path).where("at is not null").drop("event_date")


def read_staged_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored staged table partitioned by ``event_date``, columns in staged order."""
    return spark.read.schema(S.STAGED_EVENTS).parquet(path).select(*S.STAGED_COLUMNS)


def publish_staged_view(spark: SparkSession, log_paths: Sequence[str], name: str = "staged_events") -> DataFrame:
    """Register ``name`` as a view of staging over the log folders; returns ``spark.table(name)``."""
    stage_events(read_events(spark, *log_paths)).createOrReplaceTempView(name)
    return spark.table(name)


def refresh_staged_view(spark: SparkSession, name: str = "staged_events") -> DataFrame:
    """The view after an append: Spark lists the log's folders again."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


# DuckDB SQL stating the stored tables after a reload, a layout rewrite, a
# window refresh (2026-03-25 .. 2026-03-31 at the default clock value) and an
# upsert of the default snapshot into the stored history.
RELOAD_LOG_SQL = "SELECT * FROM event_log"

LAYOUT_LOG_SQL = "SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM event_log"
