"""What incoming producer batches touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C


def batch_touched_dates(batches: DataFrame) -> DataFrame:
    """One row per batch and UTC event date among its rows with an event time."""
    return (batches.where(F.col("event_time").isNotNull())
            .select("batch_id", C.utc_date("event_time").alias("event_date")).distinct())


# DuckDB SQL stating the touched dates over the ``producer_batches`` table.
BATCH_TOUCHED_DATES_SQL = """
SELECT DISTINCT batch_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM producer_batches WHERE event_time IS NOT NULL"""
