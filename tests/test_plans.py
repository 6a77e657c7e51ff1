"""Physical plans: filters reach the scan, nothing leaves the JVM, one scan where one is enough."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.plans import incremental, marts, quality, staging
from shoplens.plans.refresh import start_tracking
from shoplens.sources import events as E


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_filters_reach_the_scan(spark, sf001):
    raw = E.read_events(spark, E.table_path(sf001, "event_log"))
    plan = _plan(marts.daily_metrics(staging.stage_events(raw), S.DEFAULT_AS_OF))
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(user_id), IsNotNull(event_name)]" in plan
    assert "WindowGroupLimit" in plan
    assert "currency" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_window_filter_prunes_a_date_partitioned_log(spark, sf001):
    from shoplens.sources import store
    from shoplens.sources.log import layout_events

    path = f"{store.new_run_dir(spark, 'plan-test')}/log"
    layout_events(E.read_events(spark, E.table_path(sf001, "event_log")), path)
    staged = staging.stage_events(E.read_laid_out_events(spark, path))
    plan = _plan(marts.daily_metrics(staged, S.DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_snapshot_scans_once_and_uses_no_python(spark, sf001):
    raw = E.read_events(spark, E.table_path(sf001, "event_log"))
    plan = _plan(quality.status_snapshot(staging.stage_events(raw), S.DEFAULT_AS_OF))
    assert plan.count("FileScan parquet") == 1
    for p in (plan, _plan(marts.funnel_daily(staging.stage_events(raw), S.DEFAULT_AS_OF))):
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_staging_sorts_only_after_rows_are_dealt_by_key(spark, sf001):
    plan = _plan(staging.stage_events(E.read_events(spark, E.table_path(sf001, "event_log"))))
    before_the_shuffle = plan[plan.index("Exchange hashpartitioning"):]
    assert "Sort" in plan and "Sort" not in before_the_shuffle and "WindowGroupLimit" not in before_the_shuffle


def test_rows_staged_by_date_are_stored_without_another_shuffle(spark):
    """The events are made up for the test."""
    from shoplens.sources import store

    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    events = [(i, at + dt.timedelta(days=i % 3), i * 7919 % 1000, None, "view", *[None] * 8, at) for i in range(600)]
    path = store.new_run_dir(spark, "plan-test")
    start_tracking(spark.createDataFrame(events, S.RAW_EVENTS), path, S.DEFAULT_AS_OF)
    stored = store.read_table(spark, f"{path}/changed").withColumn("file", F.input_file_name()).collect()
    for file in {r.file for r in stored}:
        users = [r.user_id for r in stored if r.file == file]
        assert users == sorted(users)  # the order in which repeats were looked for


def test_dates_that_new_events_touch_are_sent_to_the_stored_rows(spark, monkeypatch, tmp_path):
    """The stored rows stay where they are.  The event is made up for the test."""
    from shoplens.sources import store

    at, plans = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), []
    event = spark.createDataFrame([(1, at, 1, "s", "view", *[None] * 8, at)], S.RAW_EVENTS)
    store.replace_partitions(staging.stage_events(event), str(tmp_path / "staged"), "event_date")
    monkeypatch.setattr(store, "replace_partitions", lambda df, *_: plans.append(_plan(df)))
    dates = staging.stage_events(event).select("event_date").distinct().checkpoint()
    incremental.count_defects(spark, str(tmp_path / "staged"), str(tmp_path / "defects"), dates)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
