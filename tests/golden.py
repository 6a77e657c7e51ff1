"""Fifteen hand-built log rows covering the cleaning, dedup and window rules.

The rows are made up for the tests.  Expected outputs were worked out by hand
from the rules, at the clock value 2024-03-31 12:00:00 UTC.
"""

import datetime as dt
from decimal import Decimal

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0, tzinfo=UTC)


def ts(s, tz=UTC):
    return dt.datetime.fromisoformat(s).replace(tzinfo=tz)


MSK = dt.timezone(dt.timedelta(hours=3))

# id, event_time, user, session, name, item, price, platform, region, source, lag seconds
ROWS = [
    (1, ts("2024-02-29 23:59:59"), 1, "s0", "refund", 10, None, "web", "msk", "ads", 1),
    (2, ts("2024-03-01 00:00:00"), 1, "s1", "view", 10, None, "web", "msk", "ads", 1),
    (3, ts("2024-03-31 01:30:00", MSK), 2, "s2", " View ", 11, "100.00", " IOS ", "SPB", "Organic", 1),
    (4, ts("2024-03-30 10:00:00"), 2, " s2 ", "purchase", 11, "250.50", "ios", "spb", "organic", 9),
    (5, ts("2024-03-30 10:00:00"), 2, "s2", "PURCHASE", 11, "199.99", "ios", "spb", "organic", 1),
    (6, ts("2024-03-30 11:00:00"), 3, "s3", "purchase", 12, "-5.00", None, "", "  ", 1),
    (7, ts("2024-03-30 12:00:00"), 3, None, "click", None, None, "web", "kzn", "ads", 1),
    (8, ts("2024-03-30 12:00:00"), 3, "no_session", "click", -1, None, "web", "kzn", "ads", 1),
    (9, ts("2024-03-30 13:00:00"), 4, "S2", "click", 13, None, "tv", "ekb", "referral", 1),
    (10, ts("2024-03-30 14:00:00"), 4, "S2", "add_to_cart", 13, "50.00", "android", "ekb", "referral", 1),
    (11, ts("2024-03-30 15:00:00"), None, "s5", "view", 14, None, "web", "nsk", "ads", 1),
    (12, ts("2024-03-30 16:00:00"), 5, "s5", None, 14, None, "web", "nsk", "ads", 1),
    (13, ts("2024-03-31 11:49:59"), 5, "  ", "  ", None, None, "web", "nsk", "ads", 1),
    (14, ts("2024-03-31 11:50:00"), 5, None, "purchase", 14, "0.00", "web", "nsk", "ads", 1),
    (15, ts("2024-04-01 00:00:00"), 6, "s6", "signup", None, None, "web", "msk", "organic", 1),
]


def raw_rows():
    out = []
    for (i, t, u, s, n, item, price, plat, reg, src, lag) in ROWS:
        out.append((i, t, u, s, n, item, Decimal(price) if price is not None else None, "RUB",
                    plat, reg, src, None, None, t + dt.timedelta(seconds=lag)))
    return out


D = dt.date
DAILY_METRICS = {
    D(2024, 3, 1): (1, 1, 0, Decimal("0.00"), Decimal("0.000000")),
    D(2024, 3, 30): (3, 3, 2, Decimal("199.99"), Decimal("0.666667")),
    D(2024, 3, 31): (1, 0, 1, Decimal("0.00"), Decimal("0.000000")),
    D(2024, 4, 1): (1, 1, 0, Decimal("0.00"), Decimal("0.000000")),
}
FUNNEL = {
    D(2024, 3, 1): (1, 0, 0, 0, Decimal("0"), Decimal("0"), Decimal("0")),
    D(2024, 3, 30): (1, 2, 1, 2, Decimal("2"), Decimal("0.5"), Decimal("2")),
    D(2024, 3, 31): (0, 0, 0, 1, Decimal("0"), Decimal("0"), Decimal("0")),
    D(2024, 4, 1): (0, 0, 0, 0, Decimal("0"), Decimal("0"), Decimal("0")),
}
DQ_DAILY = {
    D(2024, 3, 1): (1, 0, 0, 0, 0, 0, 0, True),
    D(2024, 3, 30): (6, 0, 1, 0, 1, 1, 1, True),
    D(2024, 3, 31): (2, 1, 0, 0, 0, 0, 0, False),
    D(2024, 4, 1): (1, 0, 0, 0, 0, 0, 0, True),
}
STAGED_IDS = {1, 2, 3, 5, 6, 7, 9, 10, 13, 14, 15}
