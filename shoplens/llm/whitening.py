"""Whitening of embeddings: principal components of equal variance.

Spark sums products of centred integer vectors, so the covariance is exact at
any size.  Its eigenvectors are first found in single precision, then corrected
in extended precision by rounds of matrix products after Ogita and Aishima, each
of which doubles the number of right digits.  Eigenvectors of eigenvalues too
close to tell apart in a round are turned together by solving the small problem
between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import store
from shoplens.llm.vectors import integers

COMPONENTS, SCALE = 4, 256
#: Rounds of correction at most; from single precision, four or five are enough unless eigenvalues nearly agree.
ROUNDS = 20


class Whitening(NamedTuple):
    """What whitens a vector: the number and sums of the fitted vectors, and its components by falling variance."""

    count: int
    sums: list[int]
    components: np.ndarray  # one in each column
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _moments(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Exact sums of the centred vectors (1 before each) multiplied by each other, as numbered cells."""
    size = len(centre) + 1
    above = np.triu_indices(size)
    total, most = np.zeros((size, size), np.int64), 0

    def cells() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"cell": above[0] * size + above[1], "total": total[above]})

    for batch in batches:
        for rows in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
            centred = np.column_stack([np.ones(rows.num_rows, np.int64), _vectors(rows) - centre])
            largest = rows.num_rows * int(np.abs(centred).max()) ** 2
            if most + largest >= 1 << 62:
                yield cells()
                total, most = np.zeros_like(total), 0
            exact = centred.astype(np.float64) if largest < 1 << 53 else centred  # floating point is faster
            total, most = total + (exact.T @ exact).astype(np.int64), most + largest
    yield cells()


def _summed(fitted: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums of products over all rows as a matrix of whole numbers."""
    size = len(centre) + 1
    cells = fitted.mapInArrow(partial(_moments, centre=centre), "cell long, total long")
    found = np.zeros((size, size), object)
    for cell, total in cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        found[divmod(cell, size)] = found[divmod(cell, size)[::-1]] = int(total)
    return found


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors in columns, in extended precision."""
    size = float(np.abs(matrix).max()) or 1.0
    a = matrix.astype(np.longdouble) / size
    one, length = np.eye(len(a), dtype=np.longdouble), np.linalg.norm(a.astype(float))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(ROUNDS):
        skew, turned = one - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(-values)
        x, values, skew, turned = x[:, order], values[order], skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        gaps = values[None, :] - values[:, None]
        doubt = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + length * np.linalg.norm(skew.astype(float)))
        close = np.abs(gaps) <= doubt
        step = np.where(close, skew / 2, (turned + values * skew) / np.where(close, 1, gaps))
        x = x + x @ step
        change = np.abs(step).max()
        borders = [0, *(np.flatnonzero(~np.diagonal(close, 1)) + 1), len(a)]
        for start, end in zip(borders, borders[1:], strict=False):
            if end - start > 1:
                group = x[:, start:end]
                inner = group.T @ (a @ group - values[start:end].mean() * group)
                turn = np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(float))[1].astype(np.longdouble)
                x[:, start:end] = group @ turn
                if np.abs(inner - np.diag(np.diag(inner))).max() > len(a) * np.finfo(np.longdouble).eps:
                    change = 1
        if change <= len(a) * np.finfo(np.longdouble).eps:
            break
    x = x @ (3 * one - x.T @ x) / 2  # the small problems are solved in double precision only
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    return values[order] * size, x[:, order]


def fit(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of all different vectors in ``x``, each counted once; none without vectors."""
    fitted = store(vectors.select("x").distinct(), "whitening-fit")
    rough = _summed(fitted, np.zeros(width, np.int64))[0]
    count = rough[0]
    if not count:
        return None
    sums = rough[1:]
    centre = np.array([s // count for s in sums], np.int64)
    centred = _summed(fitted, centre)
    rest = centred[0, 1:]
    covariance = (count * centred[1:, 1:] - np.outer(rest, rest)).astype(np.longdouble) / np.longdouble(count) ** 2
    values, axes = eigenvectors(covariance)
    trace = np.trace(covariance) or np.longdouble(1)
    values = np.where(values > trace * np.finfo(float).eps, values, 0)[:components]
    axes = axes[:, :components].astype(float)
    scaled = axes[:, values > 0] / np.sqrt(values[values > 0])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0)
    return Whitening(int(count), sums.tolist(), axes, values.astype(float), (values / trace).astype(float), float(error))


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    count, sums, axes, variances, explained, error = model
    spread = np.divide(1, np.sqrt(variances), out=np.zeros_like(variances), where=variances > 0)
    each = len(variances)
    for batch in batches:
        x = _vectors(batch).astype(object if count >= 1 << 30 else np.int64)
        off = count * x - np.array(sums, x.dtype)
        if len(sums) * int(np.abs(off).max(initial=0)) ** 2 < 1 << 63:
            deviation = (off ** 2).sum(axis=1)
        else:
            deviation = [min(d, (1 << 63) - 1) for d in (off.astype(object) ** 2).sum(axis=1)]
        values = (off / count).astype(float) @ axes * spread
        yield pa.RecordBatch.from_pydict({
            "vec_id": np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), each),
            "component": pa.array(np.tile(np.arange(1, each + 1), len(x)), pa.int32()),
            "n": np.full(len(x) * each, count),
            "deviation": pa.array(np.repeat(np.array(deviation, np.int64), each), pa.int64()),
            "whitened": values.ravel(), "explained": np.tile(explained, len(x)), "identity_error": np.full(len(x) * each, error)})


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first principal components of all embeddings, scaled to variance 1: a row per vector and component.

    ``vectors`` has vec_id and embedding; rows without a finite embedding are
    left out.  Components come by falling variance, of which ``explained`` is
    the component's share.  Where nothing varies, whitened and explained are 0.
    ``deviation`` is the squared distance to the mean times n squared, or the
    largest long if it is larger.  ``identity_error`` says how far the fitted
    vectors' whitened covariance is from the identity.  How vectors of
    different lengths are treated: see ``vectors.integers``.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    kept, width = integers(vectors.select("vec_id", "embedding"), SCALE)
    model = fit(kept, width, components) if width else None
    if model is None:
        return vectors.sparkSession.createDataFrame([], columns)
    return kept.mapInArrow(partial(_whitened, model=model), columns)
