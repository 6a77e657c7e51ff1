"""Declarative data contracts: not-null, unique and accepted-values rules.

A rule names a layer, a column and a check.  Checks return their offending
rows (``check_*``) or a failure count per rule (``evaluate_rules``).  Rules
are configuration, a few dozen rows, so they are read once on the driver to
build the aggregate expressions; the data itself is only ever aggregated on
the executors.  All not-null and accepted-values rules of one layer share a
single aggregation pass; each unique rule is one grouped count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.cleaning import count_where

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

REPORT = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    layer: str
    column_name: str
    check_kind: str
    accepted: tuple[str, ...] | None
    store_failures: bool


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule table, which people write and which doesn't grow with the data, into Rule objects."""
    rows = rules.collect()
    return [
        Rule(
            int(r["rule_id"]),
            r["layer"],
            r["column_name"],
            r["check_kind"],
            tuple(r["accepted"]) if r["accepted"] is not None else None,
            bool(r["store_failures"]),
        )
        for r in sorted(rows, key=lambda r: r["rule_id"])
    ]


def not_accepted(col: str, accepted: Sequence[str]) -> Column:
    """Non-null value outside the accepted list, compared exactly.

    A rule without a list accepts nothing, so a misconfigured rule fails
    loudly instead of passing silently.
    """
    return F.col(col).isNotNull() & ~F.col(col).isin([a for a in accepted if a is not None])


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value held by more than one row, with its ``copies``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, accepted: Sequence[str]) -> DataFrame:
    """One row per distinct non-null value outside ``accepted``, with its ``rows``; nulls pass."""
    return df.where(not_accepted(col, accepted)).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def _breaks(rule: Rule) -> Column:
    if rule.check_kind == NOT_NULL:
        return F.col(rule.column_name).isNull()
    if rule.check_kind == ACCEPTED_VALUES:
        return not_accepted(rule.column_name, rule.accepted or ())
    raise ValueError(f"rule {rule.rule_id}: unknown check kind {rule.check_kind!r}")


def offending_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rule_id`` and the whole row, for each rule a row breaks.

    All not-null and accepted-values rules share one scan.  A unique rule is
    broken by every row whose value repeats.
    """
    by_row = [F.when(_breaks(r), F.lit(r.rule_id).cast("long")) for r in rules if r.check_kind != UNIQUE]
    broken = F.array_compact(F.array(*by_row)) if by_row else F.array().cast("array<long>")
    found = df.select(F.explode(broken).alias("rule_id"), "*")
    for r in rules:
        if r.check_kind == UNIQUE:
            rows = df.join(check_unique(df, r.column_name), r.column_name, "left_semi")
            found = found.unionByName(rows.withColumn("rule_id", F.lit(r.rule_id).cast("long")))
    return found


def _failure_expr(rule: Rule) -> Column:
    if rule.check_kind == NOT_NULL:
        return count_where(F.col(rule.column_name).isNull())
    if rule.check_kind == ACCEPTED_VALUES:
        c = rule.column_name
        return F.count_distinct(F.when(not_accepted(c, rule.accepted or ()), F.col(c)))
    raise ValueError(f"rule {rule.rule_id}: unknown check kind {rule.check_kind!r}")


def _long_form(agg_row: DataFrame, rule_ids: Sequence[int]) -> DataFrame:
    """Turn one row of ``r<id>`` failure columns into (rule_id, failures) rows."""
    pairs = F.array(*[F.struct(F.lit(i).cast("long").alias("rule_id"),
                                F.col(f"r{i}").cast("long").alias("failures")) for i in rule_ids])
    return agg_row.select(F.inline(pairs))


def evaluate_rules(layers: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure count and verdict for every rule, failing or not.

    Never raises on a failed rule: the report is data, and publishing does
    not wait for it.
    """
    spark = next(iter(layers.values())).sparkSession
    parts: list[DataFrame] = []
    by_layer: dict[str, list[Rule]] = {}
    for r in rules:
        if r.layer not in layers:
            raise KeyError(f"rule {r.rule_id} names unknown layer {r.layer!r}")
        by_layer.setdefault(r.layer, []).append(r)
    for layer, layer_rules in by_layer.items():
        df = layers[layer]
        scalar = [r for r in layer_rules if r.check_kind in (NOT_NULL, ACCEPTED_VALUES)]
        if scalar:
            agg = df.agg(*[_failure_expr(r).alias(f"r{r.rule_id}") for r in scalar])
            parts.append(_long_form(agg, [r.rule_id for r in scalar]))
        for r in layer_rules:
            if r.check_kind == UNIQUE:
                dup = check_unique(df, r.column_name).agg(F.count(F.lit(1)).alias(f"r{r.rule_id}"))
                parts.append(_long_form(dup, [r.rule_id]))
            elif r.check_kind not in (NOT_NULL, ACCEPTED_VALUES):
                raise ValueError(f"rule {r.rule_id}: unknown check kind {r.check_kind!r}")
    meta = spark.createDataFrame(
        [(r.rule_id, r.layer, r.column_name, r.check_kind) for r in rules],
        "rule_id long, layer string, column_name string, check_kind string",
    )
    if not parts:
        return spark.createDataFrame([], REPORT)
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return meta.join(counts, "rule_id", "left").select(
        "rule_id", "layer", "column_name", "check_kind",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        (F.coalesce("failures", F.lit(0)) == 0).alias("passed"),
    )
