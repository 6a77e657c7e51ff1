"""Dashboard datasets against hand-worked values.  The tables are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from shoplens import schema as S
from shoplens.operators.contracts import not_accepted
from shoplens.plans import reports

FIRST, SECOND = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_kpi_cards_trend_and_lag(spark):
    metrics = spark.createDataFrame([(SECOND, 5, 4, 3, D("2.50"), D("0.75"), NOON), (FIRST, 1, 1, 0, D(0), D(0), NOON)], S.DAILY_METRICS)
    assert rows(reports.latest_day_kpis(metrics)) == [(SECOND, 5, 4, 3, D("2.50"), D("0.75"))]
    assert rows(reports.kpi_trend(metrics))[5:] == [
        (SECOND, "conversion_rate", D("0.75")), (SECOND, "dau", D(5)), (SECOND, "orders", D(3)), (SECOND, "revenue", D("2.5")), (SECOND, "sessions", D(4))]
    loaded = spark.createDataFrame([(NOON,), (NOON - dt.timedelta(days=9),)], "ingested_at timestamp")
    assert reports.refresh_lag(loaded, metrics).first()["lag_days"] == 3
    assert rows(reports.layer_row_counts({"a": metrics, "b": loaded.limit(0)})) == [("a", 2), ("b", 0)]


def test_funnel_and_defects_in_long_form(spark):
    funnel = spark.createDataFrame([(FIRST, 9, 7, 4, 2)], "dt date, users_view long, users_click long, users_cart long, users_purchase long")
    assert [(no, users) for _, no, _, users in rows(reports.funnel_steps(funnel))] == [(1, 9), (2, 7), (3, 4), (4, 2)]
    counters = ", ".join(f"{c}_cnt long" for c in reports.DQ_CHECKS)
    defects = spark.createDataFrame([(FIRST, 1, 2, 0, 4, 5, 6)], f"dt date, {counters}")
    assert {(r.check, r.cnt) for r in reports.dq_error_trend(defects).collect()} == set(zip(reports.DQ_CHECKS, (1, 2, 0, 4, 5, 6), strict=True))


def test_a_null_among_accepted_values_accepts_nothing_more(spark):
    names = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    assert rows(names.where(not_accepted("name", ["a", None]))) == [("b",)]
