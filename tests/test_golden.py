from decimal import Decimal

import pytest

from shoplens import schema as S
from shoplens.operators.contracts import Rule, evaluate_rules
from shoplens.plans import marts, quality, staging
from tests import golden as G


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(G.raw_rows(), S.RAW_EVENTS)


@pytest.fixture(scope="module")
def staged(raw):
    return staging.stage_events(raw, keep=("event_id",)).cache()


def test_staging_keeps_expected_rows(staged):
    assert {r.event_id for r in staged.collect()} == G.STAGED_IDS


def test_staging_cleans_values(staged):
    rows = {r.event_id: r for r in staged.collect()}
    assert rows[3].event_name == "view" and rows[3].platform == "ios" and rows[3].region == "spb"
    assert str(rows[3].event_date) == "2024-03-30"
    assert rows[5].price == Decimal("199.99")
    assert rows[6].price is None and rows[6].platform == "unknown" and rows[6].source == "unknown"
    assert rows[9].session_id == "S2" and rows[9].platform == "tv"
    assert rows[13].event_name == "" and rows[13].session_id is None


def test_daily_metrics(staged):
    got = {r.dt: (r.dau, r.sessions, r.orders, r.revenue, r.conversion_rate)
           for r in marts.daily_metrics(staged, G.AS_OF).collect()}
    assert got == G.DAILY_METRICS


def test_funnel(staged):
    got = {r.dt: (r.users_view, r.users_click, r.users_cart, r.users_purchase,
                  r.view_to_click, r.click_to_cart, r.cart_to_purchase)
           for r in marts.funnel_daily(staged, G.AS_OF).collect()}
    assert got == G.FUNNEL


def test_dq_daily(staged):
    got = {r.dt: (r.rows_total, r.invalid_event_name_cnt, r.purchase_without_price_cnt, r.negative_price_cnt,
                  r.unknown_platform_cnt, r.unknown_region_cnt, r.unknown_source_cnt, r.day_pass)
           for r in quality.dq_daily(staged, G.AS_OF).collect()}
    assert got == G.DQ_DAILY


def test_status_snapshot_variants(spark, raw):
    def snap(df):
        r = quality.status_snapshot(staging.stage_events(df), G.AS_OF).collect()
        assert len(r) == 1
        r = r[0]
        return (r.events_last_10m, r.invalid_event_name_cnt, r.purchase_without_price_cnt,
                r.negative_price_cnt, r.overall_pass)

    assert snap(raw) == (2, 2, 1, 0, False)
    assert snap(raw.where("event_id not in (1, 13)")) == (2, 0, 1, 0, True)
    assert snap(raw.limit(0)) == (0, 0, 0, 0, False)


def test_ratio_rounding(spark):
    from shoplens.functions.cleaning import safe_ratio

    df = spark.createDataFrame([(1, 128), (41, 640), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [Decimal("0.007813"), Decimal("0.064063"), Decimal("0.000000")]


def test_contracts_on_golden_rows(raw, staged):
    valid = ("view", "click", "add_to_cart", "purchase", "signup")
    rules = [
        Rule(1, "raw", "event_time", "not_null", None, True),
        Rule(2, "raw", "user_id", "not_null", None, True),
        Rule(3, "raw", "event_name", "not_null", None, False),
        Rule(4, "raw", "event_name", "accepted_values", valid, True),
        Rule(5, "staged", "event_name", "accepted_values", valid, False),
        Rule(6, "staged", "platform", "accepted_values", ("web", "ios", "android", "unknown"), False),
        Rule(7, "staged", "user_id", "unique", None, False),
        Rule(8, "staged", "event_date", "not_null", None, False),
    ]
    report = {r.rule_id: r.failures for r in evaluate_rules({"raw": raw, "staged": staged}, rules).collect()}
    # Users 1 to 5 each keep two staged rows.
    assert report == {1: 0, 2: 1, 3: 1, 4: 4, 5: 2, 6: 1, 7: 5, 8: 0}
