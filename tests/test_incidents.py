"""Finding what changed, what failed and where: refreshes, alerts, drill-downs, lookups and sessions.

The logs and snapshots are made up for the tests.
"""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from shoplens import schema as S
from shoplens.plans import refresh, reports, users
from shoplens.plans.staging import stage_events
from shoplens.sources import events as E
from shoplens.sources import log as L
from shoplens.sources import store
from shoplens.streaming import jobs as J

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
NAMES = ["view", "click", "add_to_cart", "purchase", "refund", ""]


@pytest.fixture(scope="module")
def raw(spark):
    rng, rows = random.Random(9), []
    for i in range(4000):
        at = START + dt.timedelta(minutes=rng.randrange(40 * 1440) if i % 3 else rng.randrange(600))
        user = 7 if i % 3 == 0 else rng.randrange(30)
        dims = [rng.choice([None, "a", "b", "B "]) for _ in range(3)]
        rows.append((i, at, user, rng.choice([None, "no_session", "s1", "s2"]), rng.choice(NAMES), 1, rng.choice([None, Decimal(3)]), "RUB",
                     *dims, None, None, at + dt.timedelta(minutes=rng.choice([0, 5, 20_000]))))
    return spark.createDataFrame(rows, S.RAW_EVENTS).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_finds_the_days_that_new_events_touch(spark, raw, tmp_path):
    out, mark, now = str(tmp_path), START + dt.timedelta(days=37), START + dt.timedelta(days=38)
    log = raw.where(raw.ingested_at <= now)
    refresh.start_tracking(log.where(log.ingested_at <= mark), out, mark)
    wanted = {r.event_time.astimezone(dt.timezone.utc).date() for r in log.where(log.ingested_at > mark).collect()}
    assert refresh.refresh_changed(log, out, now) == sorted(wanted)
    for name, build in refresh.DAILY_TABLES.items():
        stored, whole = rows(store.read_table(spark, f"{out}/{name}")), rows(build(stage_events(log), now))
        assert [r[:-1] for r in stored] == [r[:-1] for r in whole]
        assert {r[0] for r in stored if r[-1] == whole[0][-1]} == wanted & {r[0] for r in whole}
    before = store.current_version_path(spark, f"{out}/daily_metrics")
    assert refresh.refresh_changed(log, out, now) == []
    assert store.current_version_path(spark, f"{out}/daily_metrics") == before


def test_alerts_come_once_over_restarts_and_replays(spark, tmp_path):
    """Written order: passes and failures, a replay of a failed check, an old check written late, and a lasting failure."""
    def snapshot(written, check, ok, fresh=1):
        return START + dt.timedelta(minutes=check), fresh, 0, 0, 0, ok, START + dt.timedelta(minutes=written)

    written = [(1, 1, True), (6, 6, False), (7, 6, True), (8, 2, False), (11, 11, False), (16, 16, True), (16, 16, False, 0),
               (21, 21, False), (26, 26, True), (31, 31, False)]
    wanted = [(6, 1), (21, 16), (31, 26)]
    for size in (1, 4, 10):
        folder = tmp_path / f"by{size}"
        for batch in itertools.batched(written, size):
            if size == 1 and batch[0][:2] == (16, 16):
                batch = [w for w in written if w[0] == 16]  # equal instants arrive together
            spark.createDataFrame([snapshot(*w) for w in batch], S.STATUS_HISTORY).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            J.stream_alerts(spark.readStream.schema(S.STATUS_HISTORY).parquet(f"{folder}/in"), f"{folder}/out", f"{folder}/state")
        found = rows(J.read_alerts(spark, f"{folder}/out").select("check_ts", "prev_check_ts"))
        assert [tuple((t.astimezone(dt.timezone.utc) - START).seconds // 60 for t in r) for r in found] == wanted


def test_drilldown_counts_every_defect_by_every_dimension(raw):
    staged = stage_events(raw)
    fails = {
        "invalid_event_name": lambda r: r.event_name in ("refund", ""),
        "purchase_without_price": lambda r: r.event_name == "purchase" and r.price is None,
        **{f"unknown_{d}": lambda r, d=d: r[d] == "unknown" for d in ("platform", "region", "source")},
    }
    wanted, events = [], staged.collect()
    for (check, fail), dimension in itertools.product(fails.items(), ("event_name", "platform", "region", "source")):
        total, failing = Counter(r[dimension] for r in events), Counter(r[dimension] for r in events if fail(r))
        best = sorted(failing, key=lambda v: (-failing[v], v))[:2]
        wanted += [(check, dimension, i, v, failing[v], total[v]) for i, v in enumerate(best, 1)]
    assert rows(reports.defect_drilldown(staged, 2)) == sorted(wanted)


def _rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookups_read_a_small_part_of_the_log(spark, tmp_path):
    """A log of one day, so that folders alone can't help."""
    rng = random.Random(3)
    events = [(i, START + dt.timedelta(seconds=rng.randrange(86_400)), rng.randrange(10**9) if i % 5000 else 5, "s", rng.choice(NAMES), *[None] * 8, START)
              for i in range(40_000)]
    raw = spark.createDataFrame(events, S.RAW_EVENTS)
    L.index_events(raw, str(tmp_path / "log"), row_group_bytes=20_000)
    indexed = E.read_laid_out_events(spark, str(tmp_path / "log"))
    scanned = {}
    noon, one = START + dt.timedelta(hours=12), START + dt.timedelta(hours=13)
    for lookup, matches in [
        (L.Lookup("time", noon, one), lambda e: noon <= e[1] < one),
        (L.Lookup("user", START, START + dt.timedelta(days=1), user_id=5), lambda e: e[2] == 5),
        (L.Lookup("name", noon, one, event_name="purchase"), lambda e: noon <= e[1] < one and e[4] == "purchase"),
    ]:
        found = L.find_events(indexed, lookup)
        wanted = {e[0] for e in events if matches(e)}
        assert {r.event_id for r in found.collect()} == wanted and found.first()["lookup"] == lookup.name
        scanned[lookup.name] = _rows_scanned(found)
    assert max(scanned.values()) < len(events) / 4, scanned


def test_sessions_equal_a_walk_through_their_events(raw):
    staged = stage_events(raw)
    sessions = {}
    for r in sorted(staged.collect(), key=lambda r: r.event_time):
        if r.session_id not in (None, "no_session"):
            sessions.setdefault((r.user_id, r.session_id), []).append(r)
    wanted = []
    for key, events in sessions.items():
        depth = 0
        for _, group in itertools.groupby(events, key=lambda r: r.event_time):
            names = {r.event_name for r in group}  # events at the same time may be taken in any order
            while depth < 4 and NAMES[depth] in names:
                depth += 1
        prices = [r.price for r in events if r.event_name == "purchase"]
        wanted.append((*key, events[0].event_time, events[-1].event_time, len(events), len(prices), sum(p or 0 for p in prices), depth))
    assert len({w[-1] for w in wanted}) > 2
    assert rows(users.session_facts(staged)) == sorted(wanted)


def test_nothing_in_nothing_out(raw):
    staged = stage_events(raw.limit(0))
    assert reports.defect_drilldown(staged).count() == users.session_facts(staged).count() == 0
