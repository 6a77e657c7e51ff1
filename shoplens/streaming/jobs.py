"""Structured Streaming over arriving producer batches.

Producer batches land as Parquet files in a folder and are read with the
file source in arrival order.  Every query keeps a checkpoint, so a stopped
job restarted from it resumes where it stopped.

Exactly-once appends use ``foreachBatch``: micro-batch (epoch) ``e`` is
written to its own folder ``epoch-<e>`` with ``overwrite``, and its ids start
above those of the epoch before it, so the log itself is read only when a
stream starts.  A micro-batch replayed after a failure therefore produces
the same rows with the same ids and replaces its own folder instead of
adding a second copy.

Streaming aggregations cannot count distinct values or rank rows, so the
exact marts are kept by ``foreachBatch`` too: the new rows are merged into a
date-partitioned staged table, and only the dates they touch are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import schema as S
from shoplens.functions.cleaning import utc_date
from shoplens.operators.contracts import ACCEPTED_VALUES, NOT_NULL, Rule, not_accepted
from shoplens.operators.dedup import keep_first
from shoplens.operators.ticks import distinct_ticks, snapshots_from_marks
from shoplens.plans import history, incremental, marts, quality
from shoplens.plans.staging import EVENT_KEY, clean_events, stage_events
from shoplens.sources import events as E
from shoplens.sources import log as L
from shoplens.sources import store

_EPOCH_PREFIX = "epoch-"


def read_batch_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Producer batches arriving as Parquet files in ``landing_dir``, oldest file first.

    Each trigger takes all files that wait, unless a number is given.
    """
    reader = spark.readStream.schema(S.PRODUCER_BATCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _epoch_dir(append_dir: str, epoch: int) -> str:
    return f"{append_dir}/{_EPOCH_PREFIX}{epoch:012d}"


def _earlier_epochs(spark: SparkSession, path: str, epoch: int) -> list[str]:
    """Folders of the micro-batches before ``epoch``, newest first."""
    names = [n for n in store.list_children(spark, path) if n.startswith(_EPOCH_PREFIX) and int(n[len(_EPOCH_PREFIX):]) < epoch]
    return [f"{path}/{name}" for name in sorted(names, reverse=True)]


def _next_event_id(spark: SparkSession, append_dir: str, epoch: int, first_id: int) -> int:
    """One above the last id of the newest earlier epoch with rows, or ``first_id``."""
    for path in _earlier_epochs(spark, append_dir, epoch):
        following = L.next_event_id(E.read_events(spark, path))
        if following > 1:
            return following
    return first_id


def append_epoch(batch: DataFrame, epoch: int, first_id: int, append_dir: str) -> DataFrame:
    """Append one micro-batch to the log idempotently; returns the rows as stored.

    ``first_id`` is the first id above the log that the stream adds to.
    """
    spark = batch.sparkSession
    start = _next_event_id(spark, append_dir, epoch, first_id)
    target = _epoch_dir(append_dir, epoch)
    L.prepare_append(batch, start).write.mode("overwrite").parquet(target)
    return E.read_events(spark, target)


def _run(writer, checkpoint: str, available_now: bool):
    trigger = {"availableNow": True} if available_now else {"processingTime": "300 seconds"}
    q = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if available_now:
        q.awaitTermination()
    return q


def stream_ingest(stream: DataFrame, base_log: Sequence[str], append_dir: str, checkpoint: str,
                  available_now: bool = True):
    """Continuously append arriving producer rows to the log (exactly once per row)."""
    first_id = L.next_event_id(E.read_events(stream.sparkSession, *base_log))

    def each(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch, epoch, first_id, append_dir)

    return _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)


def build_marts(staged: DataFrame, out_dir: str, as_of, days: int) -> None:
    store.overwrite_table(marts.daily_metrics(staged, as_of, days), f"{out_dir}/daily_metrics")
    store.overwrite_table(marts.funnel_daily(staged, as_of, days), f"{out_dir}/funnel_daily")
    store.overwrite_table(quality.dq_daily(staged, as_of, days), f"{out_dir}/dq_daily")


def _replace_days(path: str, fresh: DataFrame, dates: DataFrame, now, days: int) -> None:
    """Put ``fresh`` in place of the stored ``dates``; the other days of the window are as of ``now`` too."""
    old = store.read_table(fresh.sparkSession, path).withColumn("updated_at", F.lit(now).cast("timestamp"))
    in_window = old.where(F.col("dt") >= F.date_sub(utc_date(F.lit(now)), days))
    kept = in_window.join(dates.select(F.col("event_date").alias("dt")), "dt", "left_anti")
    store.overwrite_table(kept.unionByName(fresh), path)


def stream_marts(stream: DataFrame, base_log: Sequence[str], append_dir: str, out_dir: str,
                 checkpoint: str, as_of, days: int = S.DEFAULT_DAYS, available_now: bool = True):
    """Append arriving rows and keep the staged table and the three daily tables exact.

    On first start the staged table and the marts are built from the log.
    Each micro-batch then merges its rows into the staged table and rewrites
    the marts' rows for the dates it touched.  ``as_of`` is the clock value of
    the reporting window, or a function that is asked once per micro-batch;
    days that have left the window leave the tables.  Replaying a micro-batch
    finds its rows already merged and changes nothing.
    """
    spark = stream.sparkSession
    clock = as_of if callable(as_of) else lambda: as_of
    staged_path = f"{out_dir}/staged"
    # A crash may have left only some of the tables, so all must be there.
    if not all(store.table_exists(spark, f"{out_dir}/{name}") for name in ("daily_metrics", "funnel_daily", "dq_daily")):
        log = E.read_events(spark, *base_log, appended=[append_dir])
        store.replace_partitions(stage_events(log, by_date=True), staged_path, "event_date", together=True)
        incremental.count_defects(spark, staged_path, f"{out_dir}/defects")
        build_marts(incremental.read_staged_table(spark, staged_path), out_dir, clock(), days)

    first_id = L.next_event_id(E.read_events(spark, *base_log))

    def each(batch: DataFrame, epoch: int) -> None:
        rows, now = append_epoch(batch, epoch, first_id, append_dir), clock()
        dates = incremental.merge_staged(rows, staged_path)
        incremental.count_defects(spark, staged_path, f"{out_dir}/defects", dates)
        touched = incremental.read_staged_table(spark, staged_path).join(F.broadcast(dates), "event_date", "left_semi")
        _replace_days(f"{out_dir}/daily_metrics", marts.daily_metrics(touched, now, days), dates, now, days)
        _replace_days(f"{out_dir}/funnel_daily", marts.funnel_daily(touched, now, days), dates, now, days)
        _replace_days(f"{out_dir}/dq_daily", quality.dq_daily(touched, now, days), dates, now, days)

    return _run(stream.writeStream.foreachBatch(each), checkpoint, available_now)


def stream_health(ticks: DataFrame, marts_dir: str, out_path: str, checkpoint: str,
                  available_now: bool = True):
    """Upsert one health snapshot per arriving clock tick, by check_ts.

    ``ticks`` is a stream of ``(tick_id, as_of, days_back, freshness_minutes)``
    rows: a file of the refresh schedule, or a ``rate`` source mapped to
    clock values in production.  Driving the snapshots from the clock rather
    than from arriving events means a silent producer still yields failing
    snapshots.  Of ticks with the same as_of the one with the least id counts,
    whenever it arrives; the stored rows keep its ``tick_id``.

    ``marts_dir`` is where ``stream_marts`` keeps the staged table and its
    defects by load time.  A tick reads those counts, and of the staged table
    only the dates on which events can still be fresh.
    """
    def each(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        t = distinct_ticks(batch).select("tick_id", "as_of", "freshness_minutes")
        if store.table_exists(spark, out_path):
            known = store.read_table(spark, out_path).select(F.col("check_ts").alias("as_of"), F.col("tick_id").alias("_known"))
            t = t.join(known, "as_of", "left").where("_known is null or tick_id <= _known").drop("_known")
        t = t.checkpoint(eager=True)
        oldest = t.select(F.min(F.unix_micros("as_of") - F.col("freshness_minutes") * F.lit(60_000_000).cast("long"))).first()[0]
        if oldest is None:
            return
        recent = incremental.read_staged_table(spark, f"{marts_dir}/staged").where(
            F.col("event_date") >= utc_date(F.timestamp_micros(F.lit(oldest))))
        snaps = snapshots_from_marks(incremental.read_defects(spark, f"{marts_dir}/defects"), recent, t)
        named = snaps.join(t.select(F.col("as_of").alias("check_ts"), "tick_id"), "check_ts")
        store.upsert_by_key(named.checkpoint(eager=True), out_path, ["check_ts"])

    return _run(ticks.writeStream.foreachBatch(each), checkpoint, available_now)


_LAST_SNAPSHOT = "check_ts timestamp, overall_pass boolean"


def stream_alerts(snapshots: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write an alert when a new health snapshot fails after one that passed, once, to ``out_dir/alerts``.

    Snapshots arrive in the order in which they were written.  One whose
    check_ts isn't later than all before it is a replay or came late; it
    neither raises nor withdraws an alert.  The last new snapshot of each
    micro-batch is kept under ``out_dir/last``.  A micro-batch done again after
    a failure starts from the one before it and replaces its own alerts.
    """
    def each(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        earlier = _earlier_epochs(spark, f"{out_dir}/last", epoch)
        state = spark.read.schema(_LAST_SNAPSHOT).parquet(earlier[0]) if earlier else spark.createDataFrame([], _LAST_SNAPSHOT)
        last = state.select(F.unix_micros("check_ts"), "overall_pass").first() or (None, None)
        last_ts, last_pass = F.timestamp_micros(F.lit(last[0]).cast("long")), F.lit(last[1]).cast("boolean")
        # Snapshots follow the run cadence, not the event volume, so ordering a batch in one task is cheap.
        arrival = Window.orderBy("written_at", "check_ts")
        latest = F.greatest(last_ts, F.max("check_ts").over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
        once = keep_first(batch, ["written_at", "check_ts"], [F.col(c).desc() for c in history.PREFERRED_COUNTS])
        new = once.withColumn("_latest", latest).where("_latest is null or check_ts > _latest").withColumns({
            "prev_check_ts": F.coalesce(F.lag("check_ts").over(arrival), last_ts),
            "_prev_pass": F.coalesce(F.lag("overall_pass").over(arrival), last_pass)}).checkpoint(eager=True)
        alerts = new.where(~F.col("overall_pass") & F.col("_prev_pass")).select(*S.ALERTS.names)
        alerts.write.mode("overwrite").parquet(_epoch_dir(f"{out_dir}/alerts", epoch))
        newest = new.select(*state.columns).unionByName(state).orderBy(F.col("check_ts").desc()).limit(1)
        newest.write.mode("overwrite").parquet(_epoch_dir(f"{out_dir}/last", epoch))

    return _run(snapshots.writeStream.foreachBatch(each), checkpoint, available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts that ``stream_alerts`` has raised."""
    return spark.read.schema(S.ALERTS).option("recursiveFileLookup", "true").parquet(f"{out_dir}/alerts")


def quarantine_rows(batches: DataFrame) -> DataFrame:
    """Producer rows the log rejects or staging drops, with the missing columns listed."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("event_time", "user_id", "event_name")])
    bad = F.col("event_time").isNull() | F.col("user_id").isNull() | F.col("event_name").isNull()
    return batches.where(bad).withColumn("missing", missing)


def stream_quarantine(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Divert incomplete arriving rows to a quarantine table (exactly-once file sink)."""
    writer = quarantine_rows(stream).writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _run(writer, checkpoint, available_now)


def _violations(batches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(rule_id, value)`` per row and broken rule; not-null violations carry no value."""
    hits = []
    for r in rules:
        if r.check_kind == NOT_NULL:
            hits.append(F.when(F.col(r.column_name).isNull(),
                               F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                                        F.lit(None).cast("string").alias("value"))))
        elif r.check_kind == ACCEPTED_VALUES:
            hits.append(F.when(not_accepted(r.column_name, r.accepted or ()),
                               F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                                        F.col(r.column_name).cast("string").alias("value"))))
    arr = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return batches.select(F.inline(arr))


def stream_contracts(stream: DataFrame, rules: Sequence[Rule], out_path: str, checkpoint: str,
                     available_now: bool = True):
    """Keep running failure tallies of raw-layer rules over arriving rows.

    State is one count per not-null rule and one per distinct offending value
    of an accepted-values rule, so it stays small however many rows arrive.
    Each micro-batch stores the complete tally table.
    """
    counts = _violations(stream, rules).groupBy("rule_id", "value").agg(F.count(F.lit(1)).alias("n"))

    def each(batch: DataFrame, epoch: int) -> None:
        store.overwrite_table(batch, out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(each)
    return _run(writer, checkpoint, available_now)


def contract_totals(tallies: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failures per rule from the stored tallies, every rule reported."""
    spark = tallies.sparkSession
    meta = spark.createDataFrame([(r.rule_id, r.column_name, r.check_kind) for r in rules],
                                 "rule_id long, column_name string, check_kind string")
    per_rule = tallies.groupBy("rule_id").agg(F.sum("n").alias("rows"), F.count("value").alias("values"))
    j = meta.join(per_rule, "rule_id", "left")
    failures = F.coalesce(F.when(F.col("check_kind") == NOT_NULL, F.col("rows")).otherwise(F.col("values")),
                          F.lit(0)).cast("long")
    return j.select("rule_id", "column_name", "check_kind", failures.alias("failures"),
                    (failures == 0).alias("passed"))


def stream_window_counts(stream: DataFrame, out_path: str, checkpoint: str, minutes: int = 10,
                         available_now: bool = True):
    """Arriving events per ten-minute window of event time, upserted by window start.

    No watermark: the contract is that late rows are never dropped, so the
    state keeps one counter per window over the whole span of event times.
    """
    counts = (stream.where(F.col("event_time").isNotNull())
              .groupBy(F.window("event_time", f"{minutes} minutes"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "events"))

    def each(batch: DataFrame, epoch: int) -> None:
        store.upsert_by_key(batch.checkpoint(eager=True), out_path, ["window_start"])

    return _run(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now)


def stream_dedup(stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "2 days",
                 available_now: bool = True):
    """Clean arriving rows and drop repeats of a staging event key seen within ``delay``.

    Unlike batch staging, the first row to arrive wins, and a repeat that
    comes more than ``delay`` after it may no longer be recognised.  Time moves
    on with the send time, so an event dated ahead by a wrong device clock
    costs no other row.
    """
    as_raw = stream.where(F.col("event_time").isNotNull()).select(
        F.lit(None).cast("long").alias("event_id"), *S.PRODUCER_COLUMNS, F.col("sent_at").alias("ingested_at"))
    cleaned = clean_events(as_raw)
    deduped = (cleaned.withWatermark("ingested_at", delay)
               .dropDuplicatesWithinWatermark(list(EVENT_KEY)))
    out = deduped.select(*S.STAGED_COLUMNS)
    writer = out.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _run(writer, checkpoint, available_now)
