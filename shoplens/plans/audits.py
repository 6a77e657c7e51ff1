"""Audits of the raw log: what staging hides, drops, merges or rewrites.

Each audit is one scan of the log followed by aggregation with map-side
partial aggregates, so the shuffled data is a few rows per task and day (or
per distinct value), not the log itself.  The duplicate audit and the
staging-loss audit need the dedup winner, so they shuffle once on the full
event key, exactly like staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.operators.dedup import rank_within_key
from shoplens.plans.staging import (
    EVENT_KEY,
    WINNER_ORDER,
    clean_columns,
    clean_events,
    stage_events,
    trailing_days,
)
from shoplens.schema import DEFAULT_DAYS, DIMENSIONS, VALID_EVENTS


def _dt(col: str = "event_time") -> Column:
    return C.utc_date(col).alias("dt")


def raw_defects_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day of the raw log: missing users and names, negative prices, malformed names."""
    name = F.col("event_name")
    cleaned = C.normalize_event_name(name)
    return raw.groupBy(_dt()).agg(
        F.count(F.lit(1)).alias("rows_total"),
        C.count_where(F.col("user_id").isNull()).alias("null_user_cnt"),
        C.count_where(name.isNull()).alias("null_event_name_cnt"),
        C.count_where(F.col("price") < 0).alias("negative_price_cnt"),
        C.count_where(name.isNotNull() & ~cleaned.isin(list(VALID_EVENTS))).alias("invalid_name_cnt"),
        C.count_where(name.isNotNull() & (name != cleaned)).alias("unclean_name_cnt"),
    )


def staging_loss_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day: raw rows, rows dropped as incomplete, duplicates removed, rows kept.

    One scan and one shuffle: every row is ranked within its event key (the
    incomplete flag is part of the key, so incomplete rows never rank against
    complete ones), then a single aggregate per day splits the rows, and
    ``raw_rows = dropped_incomplete + duplicates_removed + staged_rows`` holds
    by construction.
    """
    incomplete = F.col("user_id").isNull() | F.col("event_name").isNull()
    rows = clean_columns(raw.withColumn("incomplete", incomplete))
    ranked = rows.withColumn("rn", rank_within_key(("incomplete", "event_date") + EVENT_KEY, WINNER_ORDER))
    complete = ~F.col("incomplete")
    return ranked.groupBy(F.col("event_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        C.count_where(F.col("incomplete")).alias("dropped_incomplete"),
        C.count_where(complete & (F.col("rn") > 1)).alias("duplicates_removed"),
        C.count_where(complete & (F.col("rn") == 1)).alias("staged_rows"),
    )


def incomplete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops for a missing user or name, whole, with ``missing``."""
    missing = F.concat_ws(
        ",",
        F.when(F.col("user_id").isNull(), F.lit("user_id")),
        F.when(F.col("event_name").isNull(), F.lit("event_name")),
    )
    return raw.where(F.col("user_id").isNull() | F.col("event_name").isNull()).withColumn("missing", missing)


def duplicate_event_groups(raw: DataFrame) -> DataFrame:
    """Every event key shared by two or more complete raw rows, with the winner and price agreement.

    The rank and the grouping use the same key, so Spark shuffles once.
    """
    key = ("event_date",) + EVENT_KEY
    # Staging nulls negative prices; the audit compares the raw ones.
    ranked = raw_price_kept(raw).withColumn("rn", rank_within_key(key, WINNER_ORDER))
    groups = ranked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.when(F.col("rn") == 1, F.col("event_id"))).alias("kept_event_id"),
        F.min("raw_price").alias("pmin"),
        F.max("raw_price").alias("pmax"),
        F.count("raw_price").alias("priced"),
    )
    differ = F.coalesce(F.col("pmax") > F.col("pmin"), F.lit(False))
    conflict = differ | ((F.col("priced") > 0) & (F.col("priced") < F.col("copies")))
    return groups.where(F.col("copies") >= 2).select(
        "user_id",
        F.col("session_key"),
        "event_time",
        "event_name",
        F.col("item_key"),
        "copies",
        "kept_event_id",
        conflict.alias("price_conflict"),
    )


def raw_price_kept(raw: DataFrame) -> DataFrame:
    """``clean_events`` with the uncleaned price kept beside it as ``raw_price``."""
    return clean_events(raw.withColumn("raw_price", F.col("price")))


def late_rows_daily(raw: DataFrame) -> DataFrame:
    """Per UTC event day: rows loaded on a later day, rows dated after their loading, the largest delay."""
    delay = C.seconds_between("ingested_at", "event_time")
    return raw.groupBy(_dt()).agg(
        F.count(F.lit(1)).alias("rows_total"),
        C.count_where(C.utc_date("ingested_at") > C.utc_date("event_time")).alias("late_rows"),
        C.count_where(F.col("event_time") > F.col("ingested_at")).alias("future_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )


def dimension_cleaning_map(raw: DataFrame) -> DataFrame:
    """How staging rewrites each raw name and dimension value, with row counts.

    Each row is expanded to one ``(column_name, raw_value)`` pair per column
    and counted with a map-side partial aggregate; cleaning is applied after
    aggregation, once per distinct value.
    """
    cols = ("event_name",) + DIMENSIONS
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
    counts = raw.select(F.inline(pairs)).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    clean = F.when(F.col("column_name") == "event_name", C.normalize_event_name("raw_value")).otherwise(
        C.clean_dimension("raw_value"))
    return counts.select("column_name", "raw_value", clean.alias("clean_value"), "rows")


def ingest_volume_5m(raw: DataFrame) -> DataFrame:
    """Rows loaded and distinct users per five-minute bucket of load time."""
    return raw.groupBy(C.floor_to_seconds("ingested_at", 300).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
    )


def revenue_by_currency(raw: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Daily orders and revenue of staged purchases, split by the raw currency of the kept row."""
    staged = trailing_days(stage_events(raw, keep=("currency",)), as_of, days)
    purchases = staged.where(F.col("event_name") == "purchase")
    return purchases.groupBy(F.col("event_date").alias("dt"), "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(14,2)").alias("revenue"),
    )


# DuckDB SQL stating each audit over the ``event_log`` table.
_RAW_DT = "CAST(timezone('UTC', event_time) AS DATE)"
_VALID_SQL = "('view', 'click', 'add_to_cart', 'purchase', 'signup')"

RAW_DEFECTS_DAILY_SQL = f"""
SELECT {_RAW_DT} AS dt, count(*) AS rows_total,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_cnt,
       count(*) FILTER (WHERE event_name IS NULL) AS null_event_name_cnt,
       count(*) FILTER (WHERE price < 0) AS negative_price_cnt,
       count(*) FILTER (WHERE event_name IS NOT NULL AND lower(trim(event_name, ' ')) NOT IN {_VALID_SQL}) AS invalid_name_cnt,
       count(*) FILTER (WHERE event_name IS NOT NULL AND event_name <> lower(trim(event_name, ' '))) AS unclean_name_cnt
FROM event_log GROUP BY 1"""


QUARANTINE_INCOMPLETE_SQL = """
SELECT event_id,
       concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
                      CASE WHEN event_name IS NULL THEN 'event_name' END) AS missing
FROM event_log WHERE user_id IS NULL OR event_name IS NULL"""


LATE_ROWS_DAILY_SQL = f"""
SELECT {_RAW_DT} AS dt, count(*) AS rows_total,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) > {_RAW_DT}) AS late_rows,
       count(*) FILTER (WHERE event_time > ingested_at) AS future_rows,
       max((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0) AS max_delay_seconds
FROM event_log GROUP BY 1"""

DIMENSION_CLEANING_MAP_SQL = """
WITH v AS (
  SELECT 'event_name' AS column_name, event_name AS raw_value FROM event_log
  UNION ALL SELECT 'platform', platform FROM event_log
  UNION ALL SELECT 'region', region FROM event_log
  UNION ALL SELECT 'source', source FROM event_log)
SELECT column_name, raw_value,
       CASE WHEN column_name = 'event_name' THEN lower(trim(raw_value, ' '))
            ELSE coalesce(NULLIF(lower(trim(raw_value, ' ')), ''), 'unknown') END AS clean_value,
       count(*) AS rows
FROM v GROUP BY column_name, raw_value"""

INGEST_VOLUME_5M_SQL = """
SELECT make_timestamp(epoch_us(ingested_at) - epoch_us(ingested_at) % 300000000) AS bucket_start,
       count(*) AS rows, count(DISTINCT user_id) AS users
FROM event_log GROUP BY 1"""
