"""Audits and cards against hand-worked values.  The tables are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens import schema as S
from shoplens.plans import audits, reports
from shoplens.plans.marts import daily_metrics
from shoplens.plans.staging import stage_events


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def day(number):
    return dt.date(2026, 3, number)


# id, time, user, session, name, item, price, currency, loaded
LOG = [
    (1, at(10), 1, "a", "purchase", 5, "2.00", "RUB", at(10, 5)),
    (2, at(10), 1, " a ", "PURCHASE", 5, "3.00", "rub", at(10, 4)),  # the same event, loaded first
    (3, at(10), 1, "a", "purchase", 6, "1.50", "rub", at(10, 5)),
    (4, at(10), 2, None, "purchase", 5, "-1.00", None, at(10, 5)),
    (5, at(10), 2, "no_session", "purchase", 5, None, "RUB", at(10, 5)),  # ties with 4 on load time
    (6, at(11), 3, "c", "view", None, None, "RUB", at(11)),
    (7, at(11), 3, "c", "view", -1, None, "RUB", at(11)),
    (8, at(11), 3, "c", None, 5, None, "RUB", at(11)),
    (9, at(11), 3, "c", None, 5, None, "RUB", at(11)),  # no name: never staged, so no repeat of an event
    (10, at(12), 4, "d", "purchase", 5, "-7.00", "RUB", at(12)),
    (11, at(12), 4, "d", "purchase", 5, "-7.00", "RUB", at(13)),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, t, user, session, name, item, D(price) if price else None, currency, "web", "north", "ads", None, None, loaded)
            for i, t, user, session, name, item, price, currency, loaded in LOG]
    return spark.createDataFrame(rows, S.RAW_EVENTS)


def test_repeated_events(raw):
    found = audits.duplicate_event_groups(raw).select(
        "user_id", "session_key", "event_name", "item_key", "copies", "kept_event_id", "price_conflict")
    assert sorted(map(tuple, found.collect())) == [
        (1, "a", "purchase", 5, 2, 2, True),
        (2, "no_session", "purchase", 5, 2, 4, True),  # a price and none
        (3, "c", "view", -1, 2, 6, False),
        (4, "d", "purchase", 5, 2, 10, False),
    ]


def test_revenue_by_currency(raw):
    """Each event counts once, under the currency of the row that staging keeps."""
    found = audits.revenue_by_currency(raw, S.DEFAULT_AS_OF).collect()
    assert {tuple(r) for r in found} == {
        (day(10), "rub", 2, D("4.50")), (day(10), None, 1, D(0)), (day(12), "RUB", 1, D(0))}
    assert len(found) == 3


def test_drift_of_stored_kpis(spark, raw):
    fresh = daily_metrics(stage_events(raw), S.DEFAULT_AS_OF)
    stored = spark.createDataFrame([
        (day(9), 1, 1, 1, D("9.00"), D(1), at(9)),
        (day(10), 2, 1, 3, D("4.50"), D(3), at(10)),
        (day(11), 2, 1, 0, D(0), D(0), at(11)),  # one user fewer in the log
    ], S.DAILY_METRICS)
    assert [(r.dau, r.sessions, r.orders) for r in fresh.orderBy("dt").collect()] == [(2, 1, 3), (1, 1, 0), (1, 1, 1)]
    assert sorted(map(tuple, reports.kpi_store_drift(stored, fresh).collect())) == [
        (day(9), "only_stored", 1, None, D("9.00"), None),
        (day(10), "same", 3, 3, D("4.50"), D("4.50")),
        (day(11), "changed", 0, 0, D(0), D(0)),
        (day(12), "only_log", None, 1, None, D(0)),
    ]


def test_quality_cards(spark):
    counters = ", ".join(f"{c}_cnt long" for c in reports.DQ_CHECKS)
    daily = spark.createDataFrame([(day(11), 1, 2, 3, 4, 5, 6, False), (day(10), 0, 0, 0, 0, 0, 0, True)],
                                  f"dt date, {counters}, day_pass boolean")
    history = spark.createDataFrame([
        (at(12), 7, 0, 0, 0, True, at(12)),
        (at(12), 8, 1, 0, 0, False, at(13)),  # the same run, written again later
        (at(11), 9, 0, 0, 0, True, at(14)),
    ], S.STATUS_HISTORY)
    snapshot = (at(12), 8, False)
    latest = (day(11), 1, 2, 3, 4, 5, 6, False)

    def cards(*tables):
        return [(*r[:8], r[8] and r[8].astimezone(dt.timezone.utc), *r[9:]) for r in reports.dq_status_cards(*tables).collect()]

    assert cards(daily, history) == [latest + snapshot]
    assert cards(daily, history.limit(0)) == [latest + (None,) * 3]
    assert cards(daily.limit(0), history) == [(None,) * 8 + snapshot]
