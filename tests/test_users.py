"""Hand-worked results of the per-user reports.  The log rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens import schema as S
from shoplens.plans import users
from shoplens.plans.staging import clean_events, stage_events


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


# 2026-03-02 is a Monday.  time, user, name, item, price, source, arm
EVENTS = [
    (at(1, 23), 1, "view", 7, None, "ads", None),
    (at(2), 1, "add_to_cart", 7, None, "organic", "A"),
    (at(3), 1, "purchase", 7, "10.00", "organic", None),
    (at(4), 1, "add_to_cart", 7, None, "organic", None),
    (at(4), 1, "add_to_cart", -1, None, "organic", None),
    (at(2), 2, "view", None, None, "organic", "A"),
    (at(2), 2, "click", None, None, "ads", "B"),
    (at(3), 2, "add_to_cart", 8, None, "organic", None),
    (at(3), 2, "purchase", 8, None, "organic", None),
    (at(17), 2, "purchase", 9, "5.01", "organic", None),
    (at(9), 3, "refund", None, None, None, "b"),
    (at(8), 3, None, None, None, None, "B"),
    (at(8), None, "view", None, None, "ads", "C"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, t, u, f"s{u}", name, item, D(price) if price else None, "RUB", "web", "north", source, arm, None, t)
            for i, (t, u, name, item, price, source, arm) in enumerate(EVENTS * 2)]  # every event is sent twice
    return spark.createDataFrame(rows, S.RAW_EVENTS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_retention(raw):
    day = dt.date
    expected = [
        (day(2026, 2, 23), 0, 1, 1, D(1)), (day(2026, 2, 23), 1, 1, 1, D(1)),
        (day(2026, 3, 2), 0, 1, 1, D(1)), (day(2026, 3, 2), 2, 1, 1, D(1)),
        (day(2026, 3, 9), 0, 1, 1, D(1)),
    ]
    assert rows(users.retention_cohorts(clean_events(raw))) == expected
    assert rows(users.retention_cohorts(stage_events(raw))) == expected


def test_experiments(raw):
    assert rows(users.experiment_results(raw, stage_events(raw))) == [
        ("A", 2, 2, 3, D("15.01"), D(1), D("7.51")),
        ("B", 2, 1, 2, D("5.01"), D("0.5"), D("2.51")),
        ("b", 1, 0, 0, D(0), D(0), D(0)),
    ]


def test_acquisition(raw):
    """User 2's first two events tie on time; "ads" sorts before "organic"."""
    assert rows(users.acquisition_value(stage_events(raw))) == [
        ("ads", 2, 2, 3, D("15.01"), D("7.51")), ("unknown", 1, 0, 0, D(0), D(0))]


def test_abandoned_carts(raw):
    got = [(r.user_id, r.item_id, r.last_added_at.day, r.adds) for r in users.abandoned_carts(stage_events(raw)).collect()]
    assert got == [(1, 7, 4, 2)]


def test_reports_of_an_empty_log(raw):
    none = raw.limit(0)
    staged = stage_events(none)
    for report in (users.retention_cohorts(staged), users.experiment_results(none, staged),
                   users.acquisition_value(staged), users.abandoned_carts(staged)):
        assert report.count() == 0
