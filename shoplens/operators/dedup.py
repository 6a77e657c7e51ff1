"""Keeping one row per key.

``keep_first`` is the deduplication behind staging: per key, the row that
sorts first wins and keeps its own values.  Rows are dealt by their whole key
before they are sorted, so a user with millions of events still spreads over
many tasks, and no task sorts more than its share of a shuffle.  Dropping
losers before the shuffle would save little, as most keys have one row, but
each task would have to sort all rows of its part of the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def rank_within_key(key: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Position of a row within its key, by ``order`` (1 = first)."""
    return F.row_number().over(Window.partitionBy(*key).orderBy(*order))


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the first by ``order``, with all of its own columns."""
    return first_of_each(df.repartition(*key), key, order)


def first_of_each(dealt: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``keep_first`` for rows that are dealt by columns of the ``key`` already; they are not shuffled again."""
    return dealt.withColumn(_RN, rank_within_key(key, order)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the last by ``order`` (pass ascending columns)."""
    desc = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    return keep_first(df, key, desc)
