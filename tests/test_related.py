"""Related items against a count over all pairs.  The events are made up for the tests."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from shoplens.plans.related import related_items, session_items


def brute_force(events, k):
    sessions = defaultdict(set)
    for user, session, item in events:
        if session not in (None, "no_session") and item not in (None, -1):
            sessions[item].add((user, session))
    expected = set()
    for item, own in sessions.items():
        likeness = {other: Fraction(len(own & theirs), len(own | theirs))
                    for other, theirs in sessions.items() if other != item and own & theirs}
        best = sorted(likeness, key=lambda other: (-likeness[other], other))[:k]
        expected |= {(item, rank, other, len(own & sessions[other]), float(likeness[other])) for rank, other in enumerate(best, 1)}
    return expected


@pytest.mark.parametrize("k", [1, 3, 10])
def test_related_items_equal_all_pairs(spark, k):
    """Short sessions, one long one, common items, items of one session, ties at the cut, repeats and missing values."""
    draw = random.Random(k)
    events = [(draw.randrange(6), f"s{draw.randrange(5)}", min(int(draw.paretovariate(0.5)), 400)) for _ in range(500)]
    events += [(9, "long", item) for item in range(0, 120, 2)]
    events += [(1, None, 5), (1, "no_session", 6), (1, "S1", None), (1, "S1", -1), (1, "S1", 7), (2, "alone", 100_000)]
    rows = spark.createDataFrame(events + events[::-3], "user_id long, session_id string, item_id long")
    got = [tuple(r) for r in related_items(session_items(rows), k).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(events, k)


def test_no_events(spark):
    rows = spark.createDataFrame([], "user_id long, session_id string, item_id long")
    assert related_items(session_items(rows)).isEmpty()


def test_sessions_are_numbered_by_user_and_id(spark):
    events = [(1, "a", 5), (1, "a", 6), (1, "b", 5), (2, "a", 5), (2, "a", 5), (1, "A", 6)]
    rows = spark.createDataFrame(events, "user_id long, session_id string, item_id long")
    items = defaultdict(list)
    for r in session_items(rows.repartition(3)).collect():
        items[r.session].append((r.item_id, r.in_sessions))
    assert sorted(map(sorted, items.values())) == [[(5, 3)], [(5, 3)], [(5, 3), (6, 2)], [(6, 2)]]
