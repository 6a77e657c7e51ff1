"""Fixed schemas, value lists and defaults of the event-analytics tables.

Nothing here is inferred from data: every table is read under a declared
schema so that a malformed file fails loudly instead of silently changing
column types.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

UTC = _dt.timezone.utc

# Default clock value of a refresh run and the default reporting window.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 31, 23, 30, 0, tzinfo=UTC)
DEFAULT_DAYS = 30
DEFAULT_FRESHNESS_MINUTES = 10

# The five valid event names, in funnel order followed by signup.
VALID_EVENTS = ("view", "click", "add_to_cart", "purchase", "signup")
# Funnel steps: (position, event name, column of the funnel table).
FUNNEL_STEPS = (
    (1, "view", "users_view"),
    (2, "click", "users_click"),
    (3, "add_to_cart", "users_cart"),
    (4, "purchase", "users_purchase"),
)
# Platforms accepted by the staged-layer contract.
VALID_PLATFORMS = ("web", "ios", "android", "unknown")
# Cleaned dimension columns; null or blank becomes this value.
DIMENSIONS = ("platform", "region", "source")
UNKNOWN = "unknown"
# Sentinels of the dedup key: a missing session and a missing item.
NO_SESSION = "no_session"
NO_ITEM = -1
DEFAULT_CURRENCY = "RUB"

RAW_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_EVENTS.fields)

# The nine columns a producer sends; the log fills the rest.
PRODUCER_COLUMNS = (
    "event_time",
    "user_id",
    "session_id",
    "event_name",
    "item_id",
    "price",
    "platform",
    "region",
    "source",
)

PRODUCER_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
    + [RAW_EVENTS[c] for c in PRODUCER_COLUMNS]
)

STAGED_COLUMNS = (
    "event_time",
    "event_date",
    "user_id",
    "session_id",
    "event_name",
    "item_id",
    "price",
    "platform",
    "region",
    "source",
    "ingested_at",
)
STAGED_EVENTS = T.StructType(
    [T.StructField("event_date", T.DateType()) if c == "event_date" else RAW_EVENTS[c] for c in STAGED_COLUMNS]
)

STATUS_HISTORY = T.StructType(
    [
        T.StructField("check_ts", T.TimestampType()),
        T.StructField("events_last_10m", T.LongType()),
        T.StructField("invalid_event_name_cnt", T.LongType()),
        T.StructField("purchase_without_price_cnt", T.LongType()),
        T.StructField("negative_price_cnt", T.LongType()),
        T.StructField("overall_pass", T.BooleanType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
SNAPSHOT_COLUMNS = tuple(f.name for f in STATUS_HISTORY.fields[:-1])

ALERTS = T.StructType(
    [STATUS_HISTORY["check_ts"], T.StructField("prev_check_ts", T.TimestampType())]
    + [STATUS_HISTORY[c] for c in ("events_last_10m", "invalid_event_name_cnt", "negative_price_cnt")]
)

REFRESH_TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("freshness_minutes", T.IntegerType()),
    ]
)

CONTRACT_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("accepted", T.ArrayType(T.StringType())),
        T.StructField("store_failures", T.BooleanType()),
    ]
)

DAILY_METRICS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(14, 2)),
        T.StructField("conversion_rate", T.DecimalType(10, 6)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
KPI_COLUMNS = ("dau", "sessions", "orders", "revenue", "conversion_rate")
