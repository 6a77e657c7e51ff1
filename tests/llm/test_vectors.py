"""Vector codes and whitening against plain versions.  The vectors are made up for the tests."""

import math

import numpy as np
import pytest

from shoplens.llm import vector_codes, whitening
from shoplens.llm.vectors import LARGEST

SCHEMA = "vec_id long, embedding array<float>, label int, x int, code string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Three clusters, one vector many times over, and vectors that are no use."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 16))
    found = [(centres[i % 3] + rng.normal(size=16) * 0.05).tolist() for i in range(900)] + [[0.25] * 16] * 300
    found += [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = [((i * 37) % len(found), v, None if i % 5 == 0 else i % 4, 1, "") for i, v in enumerate(found)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def finite(vectors):
    rows = [r for r in vectors.collect() if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return sorted(rows)


def test_cover_trees_assign_like_a_full_comparison():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.integers(0, 9, (500, 3)), np.full((80, 3), 4), rng.integers(0, 3, (700, 3)) + 900])
    order, start, end, radius, first = tree = vector_codes.grow(points)
    assert sorted(order) == list(range(len(points)))
    for node in range(len(start)):
        run = points[order[start[node]:end[node]]]
        assert np.sqrt(((run - run[0]) ** 2).sum(axis=1)).max() <= radius[node]
    entries = np.array([[4, 4, 4], [900, 901, 902], [4, 4, 4], [2, 2, 2], [6, 6, 6]])  # many ties
    runs = vector_codes.assign(points, tree, entries)
    got = np.full(len(points), -1)
    for a, b, entry in zip(*runs, strict=True):
        got[order[a:b]] = entry
    wanted = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert got.tolist() == wanted.tolist()
    assert len(runs[0]) < len(points) / 2  # the far cluster went as a whole


def test_codes_equal_plain_lloyd(vectors):
    rows = finite(vectors)
    x = np.array([[math.floor(4096 * c) for c in r.embedding] for r in rows])
    code, books = [], []
    for part in np.split(x, 8, axis=1):
        book = part[:16].copy()
        for _ in range(7):
            near = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            last = book.copy()
            for k in range(16):
                if (near == k).any():
                    book[k] = part[near == k].sum(axis=0) // (near == k).sum()
        code.append(near)
        books.append(last)  # the seventh round only assigns
    error = sum(((part - book[near]) ** 2).sum(axis=1) for part, book, near in zip(np.split(x, 8, axis=1), books, code, strict=True))
    coded, codebooks = vector_codes.compress(vectors)
    assert codebooks.tolist() == np.stack(books).tolist()
    got = sorted(vector_codes.with_label_error(coded).collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.code, r.error) for r in got] == [
        (r.vec_id, "".join(f"{part[i]:02x}" for part in code), error[i]) for i, r in enumerate(rows)]
    by_label = {}
    for r, e in zip(rows, error, strict=True):
        by_label[r.label] = by_label.get(r.label, 0) + e
    assert all(r.label_error == by_label[r.label] for r in got)


def test_whitened_components_have_unit_variance(vectors):
    rows = finite(vectors)
    x = np.array([[math.floor(256 * c) for c in r.embedding] for r in rows])
    fitted = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = {(r.vec_id, r.component): r for r in whitening.whiten(vectors).collect()}
    assert len(got) == 4 * len(rows)
    deviation = ((len(fitted) * x - fitted.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(1, 5):
        plain = (x - fitted.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        ours = np.array([got[r.vec_id, k].whitened for r in rows])
        assert np.allclose(ours, plain * np.sign(ours @ plain), atol=1e-9)
        assert all(got[r.vec_id, k].deviation == d for r, d in zip(rows, deviation, strict=True))
        assert got[rows[0].vec_id, k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert all(r.n == len(fitted) and r.identity_error < 1e-9 for r in got.values())


@pytest.mark.parametrize("values", [np.arange(40.0, 0, -1), [5, 5 - 1e-9, 5 - 2e-9, 3, *[1] * 9, *np.linspace(0.1, 0.9, 20)], [2, 2, 2, 0, 0]])
def test_eigenvectors_are_right_beyond_double_precision(values):
    values = np.array(values, np.longdouble)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (3 * np.eye(len(values)) - turn.T @ turn) / 2
    matrix = turn * values @ turn.T
    found, x = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16
    assert np.abs(matrix @ x - x * found).max() < 1e-16 and np.abs(x.T @ x - np.eye(len(values))).max() < 1e-16


def test_no_few_and_uneven_vectors(spark, vectors):
    nothing = vectors.limit(0)
    assert vector_codes.with_label_error(vector_codes.compress(nothing)[0]).count() == 0
    assert whitening.whiten(nothing).count() == 0
    few = spark.createDataFrame([(1, [1.0, -2.0, 3.0], 1, 1, ""), (3, [1.0], None, 1, ""), (2, [1e30, 0.0, 0.0, 9.0], 1, 1, "")], SCHEMA)
    coded, codebooks = vector_codes.compress(few)
    assert codebooks.shape == (8, 3, 1) and codebooks.max() == LARGEST
    assert [r.error for r in coded.collect()] == [0, 0, 0]
    assert whitening.whiten(few).count() == 9
    alike = whitening.whiten(few.where("size(embedding) = 1")).collect()
    assert [(r.whitened, r.explained, r.deviation) for r in alike] == [(0, 0, 0)]
