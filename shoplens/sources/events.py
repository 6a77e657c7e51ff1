"""Reading the event tables under their fixed schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schema as S


def read_events(spark: SparkSession, *paths: str, appended: Sequence[str] = ()) -> DataFrame:
    """Scan the event log (one or more Parquet paths) under its declared schema.

    Several paths form one log, for example the loaded backfill plus the
    folders in ``appended`` that later appends go to.  Those may not exist
    yet; a missing path of the log itself is an error.
    """
    from shoplens.sources.store import path_exists

    found = [*paths, *(p for p in appended if path_exists(spark, p))]
    if not found:
        return spark.createDataFrame([], S.RAW_EVENTS)
    # Append folders hold one subfolder per write; read them all.
    return spark.read.schema(S.RAW_EVENTS).option("recursiveFileLookup", "true").parquet(*found)


def read_laid_out_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan a log written by ``layout_events``: the raw columns plus the ``event_date`` partition."""
    schema = T.StructType(S.RAW_EVENTS.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def read_producer_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.PRODUCER_BATCHES).parquet(path)


def read_status_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.STATUS_HISTORY).parquet(path)


def read_refresh_ticks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.REFRESH_TICKS).parquet(path)


def read_contract_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.CONTRACT_RULES).parquet(path)


def read_kpi_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.DAILY_METRICS).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
