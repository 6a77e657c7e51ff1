"""A log where one user holds a third of all rows, checked against a brute-force pandas version.

The rows are made up for the test: random names, sessions, prices and
re-sent copies, with nulls and padding mixed in.
"""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from shoplens import schema as S
from shoplens.plans import marts, staging

AS_OF = dt.datetime(2026, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
NAMES = ["view", "click", "add_to_cart", "purchase", "signup", " View ", "PURCHASE", "", None]


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)
    out = []
    for i in range(1, n + 1):
        user = 7 if i % 3 == 0 else rnd.choice([None] + list(range(1, 60)))
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 45))
        sess = rnd.choice([None, "  ", f"s{rnd.randrange(40)}", f" S{rnd.randrange(5)} "])
        price = rnd.choice([None, Decimal("-3.00"), Decimal("0.00"), Decimal(rnd.randrange(100, 9999)) / 100])
        item = rnd.choice([None, -1, rnd.randrange(1, 30)])
        ing = t + dt.timedelta(seconds=rnd.randrange(0, 90000))
        out.append((i, t, user, sess, rnd.choice(NAMES), item, price, "RUB", "web", "north", "ads", None, None, ing))
        if rnd.random() < 0.1:  # a re-sent copy, loaded no earlier
            out.append((i + 100000, t, user, sess, out[-1][4], item, price, "RUB", "ios", "south", "ads", None,
                        None, ing + dt.timedelta(seconds=rnd.choice([0, 5]))))
    return out


def _brute_staged(rows):
    df = pd.DataFrame(rows, columns=list(S.RAW_COLUMNS))
    df = df[df.user_id.notna() & df.event_name.notna()].copy()
    df["session_id"] = df.session_id.map(lambda s: None if s is None or s.strip(" ") == "" else s.strip(" "))
    df["event_name"] = df.event_name.map(lambda s: s.strip(" ").lower())
    df["price"] = df.price.map(lambda p: p if p is not None and p >= 0 else None)
    df["sk"] = df.session_id.fillna("no_session")
    df["ik"] = df.item_id.fillna(-1)
    df["dt"] = df.event_time.map(lambda t: t.astimezone(dt.timezone.utc).date())
    df = df.sort_values(["ingested_at", "event_id"])
    return df.drop_duplicates(["user_id", "sk", "event_time", "event_name", "ik"], keep="first")


def _ratio(n, d):
    if d <= 0:
        return Decimal("0.000000")
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def data(spark):
    rows = _rows()
    return spark.createDataFrame(rows, S.RAW_EVENTS), _brute_staged(rows)


def test_staging_matches_brute_force(data):
    raw, brute = data
    got = sorted(r.event_id for r in staging.stage_events(raw, keep=("event_id",)).collect())
    assert got == sorted(brute.event_id.tolist())


def test_marts_match_brute_force(data):
    raw, brute = data
    staged = staging.stage_events(raw)
    start = AS_OF.date() - dt.timedelta(days=30)
    win = brute[brute.dt >= start]
    got = {r.dt: (r.dau, r.sessions, r.orders, r.revenue, r.conversion_rate)
           for r in marts.daily_metrics(staged, AS_OF).collect()}
    exp = {}
    for d, g in win.groupby("dt"):
        p = g[g.event_name == "purchase"]
        sessions = g.session_id.dropna().nunique()
        revenue = sum((x for x in p.price if x is not None), Decimal("0")).quantize(Decimal("0.01"))
        exp[d] = (g.user_id.nunique(), sessions, len(p), revenue, _ratio(len(p), sessions))
    assert got == exp
    funnel = {r.dt: (r.users_view, r.users_click, r.users_cart, r.users_purchase)
              for r in marts.funnel_daily(staged, AS_OF).collect()}
    exp_f = {d: tuple(g[g.event_name == n].user_id.nunique() for n in ("view", "click", "add_to_cart", "purchase"))
             for d, g in win.groupby("dt")}
    assert funnel == exp_f
