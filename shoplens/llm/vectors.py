"""Vectors as integers of one length, which the vector operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this size count as this size, so that squares stay exact.
LARGEST = 1 << 24


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def least(vectors: DataFrame, count: int) -> list[list[int]]:
    """Vectors with the least ids; of equal ids, the lesser vector first."""
    return [r["x"] for r in vectors.orderBy("vec_id", "x").select("x").limit(count).collect()]


def integers(vectors: DataFrame, scale: int, parts: int = 1) -> tuple[DataFrame, int]:
    """Rows with a finite embedding, their scaled components rounded down in ``x`` (``array<long>``), and the length of x.

    The vector with the least id sets the length, filled up with zeros to a
    multiple of ``parts``; others are cut or filled up with zeros to it.
    """
    kept = vectors.where(usable(F.col("embedding")))
    whole = F.transform(F.col("embedding").cast("array<double>"),
                        lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    kept = kept.withColumn("x", whole).drop("embedding")
    first = least(kept, 1)
    width = -(-len(first[0]) // parts) * parts if first else 0
    sized = F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), width)), 1, width) if width else F.col("x")
    return kept.withColumn("x", F.when(F.size("x") == width, F.col("x")).otherwise(sized)), width
