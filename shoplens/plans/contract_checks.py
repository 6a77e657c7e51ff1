"""Contract checks that return offending rows rather than counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.contracts import (
    NOT_NULL,
    Rule,
    check_accepted_values,
    check_unique,
)
from shoplens.schema import VALID_EVENTS


def not_null_failures(raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per not-null rule and log row whose column is null: rule_id, column_name, event_id.

    All rules are checked in the same scan: each row yields the list of rules
    it breaks, usually empty.
    """
    chosen = [r for r in rules if r.check_kind == NOT_NULL]
    if not chosen:
        return raw.sparkSession.createDataFrame([], "rule_id long, column_name string, event_id long")
    hits = F.array(*[
        F.when(F.col(r.column_name).isNull(),
               F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.column_name).alias("column_name")))
        for r in chosen
    ])
    broken = F.filter(hits, lambda h: h.isNotNull())
    return (raw.select("event_id", broken.alias("hits"))
            .where(F.size("hits") > 0)
            .select(F.inline("hits"), "event_id"))


def snapshot_key_duplicates(history: DataFrame) -> DataFrame:
    """Every check_ts stored more than once, with its number of copies."""
    return check_unique(history, "check_ts")


def invalid_raw_event_names(raw: DataFrame, valid: Sequence[str] = VALID_EVENTS) -> DataFrame:
    """Each distinct non-null raw event name outside the valid ones, with its row count."""
    return check_accepted_values(raw, "event_name", valid)


# DuckDB SQL stating the row-level checks over the stored tables.
UNIQUE_FAILURES_SQL = """
SELECT check_ts, count(*) AS copies FROM status_history
WHERE check_ts IS NOT NULL GROUP BY check_ts HAVING count(*) > 1"""

ACCEPTED_VALUES_FAILURES_SQL = """
SELECT event_name, count(*) AS rows FROM event_log
WHERE event_name IS NOT NULL AND event_name NOT IN ('view', 'click', 'add_to_cart', 'purchase', 'signup')
GROUP BY event_name"""

NOT_NULL_FAILURES_SQL = """
SELECT r.rule_id, r.column_name, e.event_id
FROM contract_rules r JOIN event_log e
  ON (r.column_name = 'event_time' AND e.event_time IS NULL)
  OR (r.column_name = 'user_id' AND e.user_id IS NULL)
  OR (r.column_name = 'event_name' AND e.event_name IS NULL)
  OR (r.column_name = 'session_id' AND e.session_id IS NULL)
  OR (r.column_name = 'event_id' AND e.event_id IS NULL)
WHERE r.layer = 'raw' AND r.check_kind = 'not_null'"""

STORE_CONTRACT_FAILURES_SQL = """
SELECT r.rule_id, e.event_id
FROM contract_rules r JOIN event_log e
  ON (r.check_kind = 'not_null' AND (
        (r.column_name = 'event_time' AND e.event_time IS NULL)
     OR (r.column_name = 'user_id' AND e.user_id IS NULL)
     OR (r.column_name = 'event_name' AND e.event_name IS NULL)))
  OR (r.check_kind = 'accepted_values' AND r.column_name = 'event_name'
      AND e.event_name IS NOT NULL AND NOT coalesce(list_contains(r.accepted, e.event_name), false))
WHERE r.layer = 'raw' AND r.store_failures"""
