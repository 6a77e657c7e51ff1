"""The staged layer: cleaned, complete, one row per event key.

Every other data product reads staged events.  Staging drops rows without a
user or a name, cleans text columns, nulls negative prices and keeps, for
each event key, the earliest-ingested row (ties to the smaller ``event_id``).
The key is built from cleaned values, so re-sent copies that differ only in
padding or case collapse into one event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.operators.dedup import first_of_each
from shoplens.schema import DIMENSIONS, STAGED_COLUMNS

# Columns of the event key, after ``clean_events``.
EVENT_KEY = ("user_id", "session_key", "event_time", "event_name", "item_key")
# Columns by which rows are dealt to tasks: those of the event key that every complete row has.
DEALT_BY = ("event_date", "user_id", "event_time", "event_name")
# Winner order within a key.
WINNER_ORDER = ("ingested_at", "event_id")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows that staging can use: event time, user and name all present."""
    return raw.where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("event_name").isNotNull()
    )


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the UTC ``event_date``, reusing a stored one so partition filters still prune."""
    if "event_date" in df.columns:
        return df
    return df.withColumn("event_date", C.utc_date("event_time"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Complete rows with cleaned values and the event-key helper columns."""
    return clean_columns(drop_incomplete(raw))


def clean_columns(raw: DataFrame) -> DataFrame:
    """Cleaned values, ``event_date`` and the event-key helper columns, on every row given."""
    df = with_event_date(raw)
    cleaned = {
        "session_id": C.clean_session_id("session_id"),
        "event_name": C.normalize_event_name("event_name"),
        "price": C.null_negative_price("price"),
    }
    for d in DIMENSIONS:
        cleaned[d] = C.clean_dimension(d)
    df = df.withColumns(cleaned)
    return with_key_columns(df)


def with_key_columns(df: DataFrame) -> DataFrame:
    """Add the columns that stand for session and item in the event key."""
    return df.withColumns({"session_key": C.session_key("session_id"), "item_key": C.item_key("item_id")})


def dedup_events(cleaned: DataFrame, by_date: bool = False) -> DataFrame:
    """Keep the earliest-ingested row per event key (ties: smaller ``event_id``).

    ``event_date`` is part of the window key: it is a function of
    ``event_time`` so the result is unchanged, and it lets a date filter
    above staging reach the scan of a date-partitioned log.

    The helper columns are made after the shuffle, which is smaller without
    them.  With ``by_date`` each task gets a range of dates, users and times.
    """
    rows = cleaned.drop("session_key", "item_key")
    dealt = rows.repartitionByRange(*DEALT_BY) if by_date else rows.repartition(*DEALT_BY)
    return first_of_each(with_key_columns(dealt), ("event_date",) + EVENT_KEY, WINNER_ORDER)


def stage_events(raw: DataFrame, keep: Sequence[str] = (), by_date: bool = False) -> DataFrame:
    """The staged events: 11 columns, plus any raw columns named in ``keep``.

    ``by_date`` is for storing them partitioned by date: the rows of a date
    then lie together as they are, and needn't be shuffled a second time.
    """
    staged = dedup_events(clean_events(raw), by_date)
    return staged.select(*STAGED_COLUMNS, *keep)


def trailing_days(staged: DataFrame, as_of, days: int) -> DataFrame:
    """Staged rows whose date is at most ``days`` before the UTC date of ``as_of``; no upper bound."""
    start = F.date_sub(C.utc_date(F.lit(as_of)), days)
    return staged.where(F.col("event_date") >= start)
