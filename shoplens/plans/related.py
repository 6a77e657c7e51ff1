"""Items that share sessions: the list a shop shows beside a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schema import NO_ITEM, NO_SESSION

SESSION = ["user_id", "session_id"]


def session_items(events: DataFrame) -> DataFrame:
    """Every item of every session once, with the number of sessions it is in: session, item_id, in_sessions.

    Repeats of an event cannot change the result, so ``events`` may be complete log rows or staged ones.
    Sessions are numbered, as their long ids would fill most of every later shuffle.  A session gets the
    place of its first item among the sorted rows of its task, which is the same if the task runs again.
    """
    once = (events.where((F.col("session_id") != NO_SESSION) & (F.col("item_id") != NO_ITEM))
            .select(*SESSION, "item_id").repartition(*SESSION).distinct().sortWithinPartitions(*SESSION, "item_id"))
    first = F.min("_place").over(Window.partitionBy(*SESSION))
    items = once.withColumn("_place", F.monotonically_increasing_id()).select(first.alias("session"), "item_id")
    return items.join(items.groupBy("item_id").agg(F.count(F.lit(1)).alias("in_sessions")), "item_id")


def related_items(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items most like each item: sessions with both over sessions with either; equal likeness by item id.

    ``items`` comes from ``session_items``, stored, as it is read several
    times.  Only items in two or more sessions are paired with each other.
    A pair with an item of a single session shares just that one, so likeness
    falls as the other item's sessions grow in number: the ``k + 1`` items of
    a session that are in the fewest sessions hold all partners that count.
    """
    ours = items.select("session", "item_id", F.col("in_sessions").alias("own"))
    theirs = items.select("session", F.col("item_id").alias("related_id"), F.col("in_sessions").alias("other"))

    rarest = F.row_number().over(Window.partitionBy("session").orderBy("other", "related_id"))
    few = theirs.withColumn("_place", rarest).where(F.col("_place") <= k + 1).drop("_place")
    once = (ours.join(few, "session")
            .where((F.col("item_id") != F.col("related_id")) & ((F.col("own") == 1) | (F.col("other") == 1)))
            .select("item_id", "related_id", "own", "other", F.lit(1).cast("long").alias("shared_sessions")))

    both = (ours.where("own > 1").join(theirs.where("other > 1"), "session").where("item_id < related_id")
            .groupBy("item_id", "related_id", "own", "other").agg(F.count(F.lit(1)).alias("shared_sessions")))
    names = ("item_id", "related_id", "own", "other")
    turned = [F.struct(*(F.col(c).alias(name) for c, name in zip(order, names, strict=True)))
              for order in (names, ("related_id", "item_id", "other", "own"))]
    both_ways = both.select(F.explode(F.array(*turned)).alias("pair"), "shared_sessions").select("pair.*", "shared_sessions")

    either = F.col("own") + F.col("other") - F.col("shared_sessions")
    # Decimals of 26 places tell any two fractions of fewer than 10^12 sessions apart; doubles may not.
    exact = F.col("shared_sessions").cast("decimal(37,25)") / either.cast("decimal(13,0)")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(exact.desc(), "related_id"))
    return (once.unionByName(both_ways).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("item_id", "rank", "related_id", "shared_sessions", (F.col("shared_sessions") / either).alias("likeness")))
