"""Snapshots and windows of every scheduled run against versions that restage the log for each.

The log and the schedule are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shoplens import schema as S
from shoplens.operators.ticks import snapshots_at_ticks
from shoplens.plans import history
from shoplens.plans.staging import stage_events
from shoplens.sources import store
from shoplens.streaming import jobs as J

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TICKS = "tick_id long, as_of timestamp, days_back int, freshness_minutes int"


@pytest.fixture(scope="module")
def raw(spark):
    """Three days of events: a backfill loaded at once, re-sent copies, late rows and clocks that run years ahead."""
    rng, rows = random.Random(4), []
    for i in range(600):
        at = START + dt.timedelta(minutes=rng.randrange(3 * 1440))
        late = rng.choice([0, 0, 1, 5, 9, 10, 11, 600])
        loaded = START + dt.timedelta(days=1) if at < START + dt.timedelta(days=1) else at + dt.timedelta(minutes=late)
        if i % 97 == 0:
            at = dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc)
        name = rng.choice(["view", "purchase", "refund"] if loaded > START + dt.timedelta(days=2) else ["view", "purchase"])
        row = (at, rng.randrange(20), "s", name, 1, rng.choice([None, Decimal("2.00")]), "RUB", "web", "north", "ads", None, None)
        rows.append((i, *row, loaded))
        if i % 10 == 0:
            rows.append((i + 1000, *row, loaded + dt.timedelta(minutes=rng.choice([0, 30]))))
    return spark.createDataFrame(rows, S.RAW_EVENTS).cache()


@pytest.fixture(scope="module")
def ticks(spark):
    """Irregular runs: before the first event, several within a minute, at load times, after a long gap; one repeated."""
    at = [-600, 0, 1440, 1440.2, 1440.5, 1450, 1451, 1500, 2000, 2010, 2880, 4321, 40000, 1500]
    return spark.createDataFrame([(i, START + dt.timedelta(minutes=m), i % 4, 10 if i % 3 else 25) for i, m in enumerate(at)], TICKS)


def seen_at(raw, as_of):
    """What a run at ``as_of`` stages: the rows of this log need no cleaning."""
    first = {}
    for r in sorted(raw.collect(), key=lambda r: (r.ingested_at, r.event_id)):
        if r.ingested_at <= as_of:
            first.setdefault((r.user_id, r.session_id, r.event_time, r.event_name, r.item_id), r)
    return list(first.values())


def restaged(raw, ticks):
    found = {}
    for t in sorted(ticks.collect(), key=lambda t: -t.tick_id):
        seen = seen_at(raw, t.as_of)
        fresh = sum(r.event_time >= t.as_of - dt.timedelta(minutes=t.freshness_minutes) for r in seen)
        invalid = sum(r.event_name == "refund" for r in seen)
        unpriced = sum(r.event_name == "purchase" and r.price is None for r in seen)
        found[t.as_of] = (t.as_of, fresh, invalid, unpriced, 0, fresh > 0 and not invalid)
    return sorted(found.values())


def kpis(seen):
    """Users, orders and revenue of each day."""
    days = {}
    for r in seen:
        users, orders = days.setdefault(r.event_time.astimezone(dt.timezone.utc).date(), (set(), []))
        users.add(r.user_id)
        orders += [r.price or 0] if r.event_name == "purchase" else []
    return {day: (len(users), len(orders), sum(orders)) for day, (users, orders) in days.items()}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshots_equal_restaging_for_each_tick(spark, raw, ticks):
    staged = stage_events(raw)
    wanted = restaged(raw, ticks)
    assert len({r[1] for r in wanted}) > 4 and any(r[-1] for r in wanted)
    assert rows(history.snapshot_backfill(staged, ticks)) == wanted
    assert rows(snapshots_at_ticks(staged, ticks.limit(0))) == []
    assert [r[1:] for r in rows(history.snapshot_backfill(staged.limit(0), ticks.limit(1)))] == [(0, 0, 0, 0, False)]
    flips = [(b[0], a[0], b[1], b[2], b[4]) for a, b in zip(wanted, wanted[1:], strict=False) if a[-1] and not b[-1]]
    assert flips and rows(history.alert_transitions(history.snapshot_backfill(staged, ticks))) == flips


def test_audit_reports_only_snapshots_that_differ(spark, raw, ticks):
    ticks = ticks.replace(25, 10, ["freshness_minutes"])
    right = restaged(raw, ticks)
    stored = [(*r, START) for r in right]
    stored[3] = (right[3][0], 77, *right[3][2:], START)
    stored.append((*right[5][:5], not right[5][5], START - dt.timedelta(days=1)))  # replaced since
    found = rows(history.snapshot_audit(stage_events(raw), spark.createDataFrame(stored, S.STATUS_HISTORY)))
    assert found == [(right[3][0], 77, right[3][1], right[3][2], right[3][2], right[3][5], right[3][5])]


def test_window_sizes(raw, ticks):
    staged = stage_events(raw)
    days = [r.event_date for r in staged.select("event_date").collect()]
    wanted = []
    for t in ticks.collect():
        inside = [d for d in days if d >= t.as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=t.days_back)]
        wanted.append((t.tick_id, t.as_of, t.days_back, len(inside), len(set(inside))))
    assert rows(history.tick_window_sizes(staged, ticks)) == sorted(wanted)


def test_restatement_equals_restaging_at_the_first_tick_after_each_day(raw, ticks):
    wanted, at = [], [t.as_of for t in ticks.collect()]
    for day, now in kpis(seen_at(raw, max(at))).items():
        later = [t for t in at if t.astimezone(dt.timezone.utc).date() > day]
        if later:
            first = kpis(seen_at(raw, min(later))).get(day, (0, 0, 0))
            wanted.append((day, min(later), *[x for pair in zip(first, now, strict=True) for x in pair]))
    assert len(wanted) == 3
    assert rows(history.late_data_restatement(stage_events(raw), ticks)) == sorted(wanted)


def test_live_snapshots_equal_restaging_though_ticks_repeat(spark, raw, ticks, tmp_path):
    """Ticks arrive in two runs; the repeated one comes with the greater id in one order and the lesser in the other."""
    batches = raw.where("event_id < 0").selectExpr("0L batch_id", "ingested_at sent_at", *S.PRODUCER_COLUMNS)
    raw.write.parquet(str(tmp_path / "log"))
    batches.write.parquet(str(tmp_path / "landing"))
    later = raw.where("event_id % 3 = 0").selectExpr("1L batch_id", "ingested_at + interval 3 minutes sent_at", *S.PRODUCER_COLUMNS)
    later = later.withColumn("user_id", later.user_id + 50)
    marts = str(tmp_path / "marts")
    for _ in range(2):
        J.stream_marts(J.read_batch_stream(spark, str(tmp_path / "landing")), [str(tmp_path / "log")], str(tmp_path / "appends"), marts,
                       str(tmp_path / "marts-state"), START)
        later.write.mode("append").parquet(str(tmp_path / "landing"))
        later = later.limit(0)
    whole = J.E.read_events(spark, str(tmp_path / "log"), str(tmp_path / "appends"))
    wanted = restaged(whole, ticks)
    for order in (1, -1):
        folder = tmp_path / f"ticks{order}"
        for part in ("tick_id < 9", "tick_id >= 9")[::order]:
            ticks.where(part).coalesce(1).write.mode("append").parquet(str(folder))
            stream = spark.readStream.schema(TICKS).parquet(str(folder))
            J.stream_health(stream, marts, f"{folder}-out", f"{folder}-state")
        assert rows(store.read_table(spark, f"{folder}-out").drop("tick_id")) == wanted
