"""Erasing users leaves what a log without them would have given.  The log rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from shoplens import schema as S
from shoplens.plans.audits import incomplete_rows
from shoplens.plans.erasure import erase_users, superseded
from shoplens.plans.refresh import DAILY_TABLES, refresh_all
from shoplens.plans.staging import stage_events
from shoplens.sources import store
from shoplens.sources.log import reload_events


def test_tables_equal_those_of_a_log_without_the_users(spark):
    def row(number, user, day, name, price=None):
        at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
        return (number, at, user, f"s{user}", name, 5, price, "RUB", "web", "north", "ads", None, None, at)

    events = [row(1, 1, 10, "purchase", Decimal("2.00")), row(2, 2, 10, "purchase", Decimal("3.00")), row(3, 2, 10, "refund"),
              row(4, 1, 11, "view"), row(5, None, 12, "view"), row(6, 1, 12, None), row(7, 2, 12, None), row(8, 3, 13, "click")]
    rules = spark.createDataFrame([(1, "raw", "event_name", "not_null", None, True), (2, "staged", "event_name", "accepted_values", ["view"], True)],
                                  S.CONTRACT_RULES)
    out = store.new_run_dir(spark, "test-erasure")
    log = reload_events(spark.createDataFrame(events, S.RAW_EVENTS), f"{out}/event_log")
    refresh_all(log, rules, out, S.DEFAULT_AS_OF)
    store.overwrite_table(incomplete_rows(log), f"{out}/quarantine")
    snapshots = store.read_table(spark, f"{out}/status_snapshots").collect()

    later = S.DEFAULT_AS_OF + dt.timedelta(hours=1)
    erase_users(spark, out, [1, 77], later)

    def stored(name):
        return sorted(map(repr, store.read_table(spark, f"{out}/{name}").collect()))

    left = log.where("user_id is null or user_id <> 1")
    assert sorted(r.event_id for r in store.read_table(spark, f"{out}/event_log").collect()) == [2, 3, 5, 7, 8]
    staged = stage_events(left)
    assert store.read_table(spark, f"{out}/staged", S.STAGED_EVENTS).select(*S.STAGED_COLUMNS).exceptAll(staged).isEmpty()
    assert store.read_table(spark, f"{out}/staged").count() == staged.count() == 3
    for name, build in DAILY_TABLES.items():
        assert stored(name) == sorted(map(repr, build(staged, later).collect()))
    assert [r.dt.day for r in store.read_table(spark, f"{out}/daily_metrics").orderBy("dt").collect()] == [10, 13]
    assert [r.event_id for r in store.read_table(spark, f"{out}/contract_failures/raw").collect()] == [7]
    assert {r.user_id for r in store.read_table(spark, f"{out}/contract_failures/staged").collect()} == {2, 3}
    assert {r.event_id for r in store.read_table(spark, f"{out}/quarantine").collect()} == {5, 7}
    assert store.read_table(spark, f"{out}/status_snapshots").collect() == snapshots

    replaced = superseded(spark, out)
    assert {folder.removeprefix(f"{out}/") for folder in replaced} == {
        f"{name}/v00000001" for name in ("event_log", "staged", "quarantine", "contract_failures/raw", "contract_failures/staged")}
    erase_users(spark, out, [1, 77], later)
    assert sorted(superseded(spark, out)) == sorted(replaced)  # the second run found nothing to erase


def test_the_last_users_can_be_erased(spark):
    at = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    rows = [(1, at, 1, "s", "view", 5, None, "RUB", "web", "north", "ads", None, None, at)]
    out = store.new_run_dir(spark, "test-erasure")
    log = reload_events(spark.createDataFrame(rows, S.RAW_EVENTS), f"{out}/event_log")
    refresh_all(log, spark.createDataFrame([], S.CONTRACT_RULES), out, S.DEFAULT_AS_OF)
    for _ in range(2):
        erase_users(spark, out, [1], S.DEFAULT_AS_OF)
        for name in ("event_log", "daily_metrics", "funnel_daily", "dq_daily"):
            assert store.read_table(spark, f"{out}/{name}").isEmpty()


def test_the_other_rows_stay_in_their_order(spark):
    """Rows are not dealt anew to find those of a few users."""
    at = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    rows = [(i, at, i * 7919 % 100, "s", "view", 5, None, "RUB", "web", "north", "ads", None, None, at) for i in range(300)]
    out = store.new_run_dir(spark, "test-erasure")
    log = reload_events(spark.createDataFrame(rows, S.RAW_EVENTS).coalesce(1), f"{out}/event_log")
    refresh_all(log, spark.createDataFrame([], S.CONTRACT_RULES), out, S.DEFAULT_AS_OF)
    erase_users(spark, out, [1], S.DEFAULT_AS_OF)
    assert [r.event_id for r in store.read_table(spark, f"{out}/event_log").collect()] == [r[0] for r in rows if r[2] != 1]
