"""Erasing users from the stored log and from everything derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.refresh import DAILY_TABLES
from shoplens.schema import DEFAULT_DAYS, STAGED_EVENTS
from shoplens.sources import store

#: Stored tables that hold users' rows, and the column each is partitioned by.
USER_TABLES = {"event_log": None, "staged": "event_date", "quarantine": None}
FAILURES = "contract_failures"


def erase_users(spark: SparkSession, out_dir: str, users: Sequence[int], as_of, days: int = DEFAULT_DAYS) -> None:
    """Remove ``users`` from all tables under ``out_dir``, then bring the daily tables up to date.

    The event key includes the user, so staged events of other users stay as
    they are and nothing is staged again.  Rows without a user stay, and so do
    health snapshots.  Tables that hold none of the users are not rewritten; an
    erasure that stopped halfway is simply done again.

    Earlier versions of the tables still hold the rows.  ``superseded`` lists
    their folders, for whoever owns the storage to delete.
    """
    erased = F.broadcast(spark.createDataFrame([(u,) for u in sorted(set(users))], "user_id long"))
    layers = {f"{FAILURES}/{layer}": "rule_id" for layer in store.list_children(spark, f"{out_dir}/{FAILURES}")}
    for name, partition in (USER_TABLES | layers).items():
        _erase(spark, f"{out_dir}/{name}", erased, partition)
    staged = store.read_table(spark, f"{out_dir}/staged", STAGED_EVENTS)
    for name, build in DAILY_TABLES.items():
        store.overwrite_table(build(staged, as_of, days), f"{out_dir}/{name}")


def _erase(spark: SparkSession, path: str, erased: DataFrame, partition: str | None) -> None:
    if not store.has_files(spark, path):
        return
    rows = store.read_table(spark, path)
    if "user_id" in rows.columns and not rows.join(erased, "user_id", "left_semi").isEmpty():
        kept = rows.join(erased, "user_id", "left_anti").select(*rows.columns)
        # Every stored file is of one partition, so the rows of a partition lie together already.
        store.overwrite_table(kept, path, [partition] if partition else None, together=True)


def superseded(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of earlier versions of the tables that hold users' rows."""
    names = [*USER_TABLES, *(f"{FAILURES}/{layer}" for layer in store.list_children(spark, f"{out_dir}/{FAILURES}"))]
    return [folder for name in names for folder in store.earlier_versions(spark, f"{out_dir}/{name}")]
