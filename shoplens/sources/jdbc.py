"""The relational connector: copying the event log to and from a database table.

Reads are split into ``num_partitions`` ranges of ``event_id`` between its
bounds, so every executor reads its own slice in parallel.  The database must
be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schema as S


def write_events_jdbc(log: DataFrame, url: str, table: str, properties: dict | None = None,
                      mode: str = "append") -> None:
    """Write the log's rows to ``table``; columns keep their default database types."""
    log.select(*S.RAW_COLUMNS).write.jdbc(url, table, mode=mode, properties=properties or {})


def read_events_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Read ``table`` back in parallel by ``event_id`` ranges, under the log's schema."""
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN(event_id) AS lo, MAX(event_id) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], S.RAW_EVENTS)
    df = spark.read.jdbc(url, table, column="event_id", lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RAW_EVENTS.fields])
