"""What users do over their whole history: retention, experiments, acquisition, abandoned carts and sessions.

None of these look at a reporting window.  Each first reduces the log to one
small row per user (and week, arm or item), which map tasks do before the
shuffle, so one account with a large share of all events stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.schema import NO_ITEM, NO_SESSION


def _week(day: str) -> Column:
    """The Monday that starts a date's week."""
    return F.date_sub(day, F.weekday(day))


def _revenue(total: str) -> Column:
    return F.coalesce(F.sum(total), F.lit(0)).cast("decimal(22,2)").alias("revenue")


def _per_user(revenue: str, users: str) -> Column:
    return F.round(F.col(revenue) / F.col(users).cast("decimal(20,0)"), 2).cast("decimal(22,2)")


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users per cohort (week of their first event) and later week in which they were active.

    Repeats of an event cannot change the result, so ``events`` may be complete log rows or staged ones.
    """
    active = events.select("user_id", _week("event_date").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_users"))
    weeks_since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    everyone = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
    return counts.withColumn("cohort_users", everyone.over(Window.partitionBy("cohort_week"))).select(
        "cohort_week", weeks_since.alias("weeks_since"), "cohort_users", "active_users",
        C.safe_ratio("active_users", "cohort_users").alias("retention"))


def experiment_results(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Users, later buyers, orders and revenue per experiment arm.

    A user counts from the first log row that carries the arm; any staged
    purchase from then on is an outcome.  Arms without buyers stay, with zeros.
    """
    exposed = (raw.where(F.col("experiment_id").isNotNull() & F.col("user_id").isNotNull())
               .groupBy("experiment_id", "user_id").agg(F.min("event_time").alias("exposed_at")))
    bought = staged.where(F.col("event_name") == "purchase").select("user_id", "event_time", "price")
    outcomes = (bought.join(exposed, "user_id").where(F.col("event_time") >= F.col("exposed_at"))
                .groupBy("experiment_id", "user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spent"))
                .groupBy("experiment_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
                                              _revenue("spent")))
    arms = exposed.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("users"))
    return arms.join(outcomes, "experiment_id", "left").fillna(0, ["buyers", "orders", "revenue"]).select(
        "experiment_id", "users", "buyers", "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        C.safe_ratio("buyers", "users").alias("conversion_rate"),
        _per_user("revenue", "users").alias("revenue_per_user"))


def acquisition_value(staged: DataFrame) -> DataFrame:
    """Users, buyers, orders and revenue per traffic source that first brought the user.

    Where a user's first events tie on time, the source that sorts first by bytes counts.
    """
    is_purchase = F.col("event_name") == "purchase"
    users = staged.groupBy("user_id").agg(
        F.min(F.struct("event_time", "source"))["source"].alias("source"),
        C.count_where(is_purchase).alias("orders"),
        F.sum(F.when(is_purchase, F.col("price"))).alias("spent"))
    return (users.groupBy("source")
            .agg(F.count(F.lit(1)).alias("users"), C.count_where(F.col("orders") > 0).alias("buyers"),
                 F.sum("orders").alias("orders"), _revenue("spent"))
            .withColumn("revenue_per_user", _per_user("revenue", "users")))


def abandoned_carts(staged: DataFrame) -> DataFrame:
    """Items a user put in the cart and did not buy at or after the last time they did so."""
    added, bought = F.col("event_name") == "add_to_cart", F.col("event_name") == "purchase"
    carts = staged.where(F.col("item_id") != NO_ITEM).where(added | bought).groupBy("user_id", "item_id").agg(
        F.max(F.when(added, F.col("event_time"))).alias("last_added_at"),
        F.max(F.when(bought, F.col("event_time"))).alias("last_bought_at"),
        C.count_where(added).alias("adds"))
    open_cart = F.col("last_bought_at").isNull() | (F.col("last_bought_at") < F.col("last_added_at"))
    return carts.where(F.col("last_added_at").isNotNull() & open_cart).drop("last_bought_at")


def session_facts(staged: DataFrame) -> DataFrame:
    """One row per user and session: its span, events, orders, revenue and ``funnel_depth``.

    The depth is how many of view, click, cart and purchase it took in this
    order.  A click counts from the first view on, a cart up to the last
    purchase.  So with the session's first view and last purchase at hand, the
    first such click and the last such cart decide, and these are plain
    aggregates: no task has to sort a session, however long it is.
    """
    key, name, at = ["user_id", "session_id"], F.col("event_name"), F.col("event_time")
    events = staged.where(F.col("session_id").isNotNull() & (F.col("session_id") != NO_SESSION))
    purchase = name == "purchase"
    facts = events.groupBy(*key).agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("events"),
        C.count_where(purchase).alias("orders"), F.sum(F.when(purchase, F.col("price"))).alias("spent"),
        F.min(F.when(name == "view", at)).alias("viewed"), F.max(F.when(purchase, at)).alias("bought"))
    steps = events.where(name.isin("click", "add_to_cart")).select(*key, "event_name", "event_time")
    viewed = facts.where(F.col("viewed").isNotNull()).select(*key, "viewed", "bought")
    cart = name == "add_to_cart"
    further = steps.join(viewed, key).groupBy(*key).agg(
        F.min(F.when((name == "click") & (at >= F.col("viewed")), at)).alias("clicked"),
        F.max(F.when(cart, at)).alias("last_cart"),
        F.max(F.when(cart & (at <= F.col("bought")), at)).alias("bought_cart"))
    depth = (F.when(F.col("viewed").isNull(), 0).when(F.col("clicked").isNull(), 1)
             .when(F.col("bought_cart") >= F.col("clicked"), 4).when(F.col("last_cart") >= F.col("clicked"), 3).otherwise(2))
    return facts.join(further, key, "left").select(
        *key, "started_at", "ended_at", "events", "orders",
        F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("revenue"), depth.alias("funnel_depth"))
