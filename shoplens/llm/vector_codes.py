"""Short codes for vectors: every part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are learned with Lloyd's rounds over cover trees.  Each block of
vectors has a tree for every part, built once and stored: a node covers a run of
points within a radius of its centre, and cumulative sums give the total of any
run.  In a round, a node whose nearest entry is nearer than all others by more
than twice its radius gives its whole run to that entry, by the triangle
inequality.  Only other nodes are opened, down to comparisons of single points.
All arithmetic is on integers, so results don't depend on how rows are split up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import store
from shoplens.llm.vectors import integers, least

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors that share trees: they are what a task holds in memory at once.
BLOCK = 4096
#: A node with no more points than this is not divided further.
LEAF = 12

Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grow(points: np.ndarray) -> Tree:
    """Cover tree over points: their order, then start, end, radius and first child of every node.

    The centre of a node is the first point of its run.  Children of a node
    have half its radius and follow one another; a leaf has no first child (0).
    """
    order = np.arange(len(points))
    starts, ends, radii, first = [0], [len(points)], [0.0], [0]
    node = 0
    while node < len(starts):
        start, end = starts[node], ends[node]
        run = order[start:end].copy()
        far = np.sqrt(((points[run] - points[run[0]]) ** 2).sum(axis=1).astype(np.float64))
        radii[node] = float(far.max())
        if end - start > LEAF and radii[node] > 0:
            first[node], at, reach = len(starts), start, radii[node] / 2
            while len(run):
                near = far <= reach
                near[0] = True
                order[at:at + near.sum()] = run[near]
                starts.append(at)
                at += int(near.sum())
                ends.append(at)
                radii.append(0.0)
                first.append(0)
                run = run[~near]
                if len(run):
                    far = np.sqrt(((points[run] - points[run[0]]) ** 2).sum(axis=1).astype(np.float64))
        node += 1
    return order, np.array(starts), np.array(ends), np.array(radii), np.array(first)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(axis=1)


def assign(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of points in the tree's order (start, end) and the nearest entry of each, the first of equally near ones."""
    order, starts, ends, radii, first = tree
    found, nodes = [], np.zeros(min(1, len(order)), np.int64)
    single = np.zeros(0, np.int64)
    while len(nodes):
        far = np.sqrt(_distances(points[order[starts[nodes]]], entries).astype(np.float64))
        best = far.argmin(axis=1)
        others = far.copy()
        others[np.arange(len(nodes)), best] = np.inf
        # A little room for rounding: what it keeps open is compared exactly.
        sure = others.min(axis=1) > (far.min(axis=1) + 2 * radii[nodes]) * (1 + 1e-12) + 1e-6
        found.append((starts[nodes[sure]], ends[nodes[sure]], best[sure]))
        still = nodes[~sure]
        leaves = still[first[still] == 0]
        single = np.concatenate([single, _ranges(starts[leaves], ends[leaves])])
        inner = still[first[still] > 0]
        nodes = _children(inner, ends, first)
    found.append((single, single + 1, _distances(points[order[single]], entries).argmin(axis=1)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of all ranges."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _children(nodes: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Children follow their first one until one ends where the parent does."""
    found, now = [], first[nodes]
    while len(nodes):
        found.append(now)
        more = ends[now] < ends[nodes]
        nodes, now = nodes[more], now[more] + 1
    return np.concatenate([np.zeros(0, np.int64), *found])


_TREE = ("order", "start", "end", "radius", "first")
_TYPES = (np.int32, np.int32, np.int32, np.float64, np.int32)
_TREES = pa.list_(pa.struct([(name, pa.binary()) for name in _TREE]))
_BLOCKS = "points binary, trees array<struct<order: binary, start: binary, end: binary, radius: binary, first: binary>>"


def _plant(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with the trees of their parts."""
    for batch in batches:
        for rows in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
            points = rows["x"].flatten().to_numpy().reshape(-1, width)
            trees = [dict(zip(_TREE, (a.astype(t).tobytes() for a, t in zip(grow(part), _TYPES, strict=True)), strict=True))
                     for part in np.split(points, PARTS, axis=1)]
            whole = {name: pa.ListArray.from_arrays([0, rows.num_rows], rows[name]) for name in ("vec_id", "label")}
            yield pa.RecordBatch.from_pydict(whole | {"points": [points.astype(np.int32).tobytes()], "trees": pa.array([trees], _TREES)})


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, Tree]]]]:
    for batch in batches:
        for block in (batch.slice(at, 1) for at in range(batch.num_rows)):
            points = np.frombuffer(block["points"][0].as_py(), np.int32).reshape(-1, width).astype(np.int64)
            trees = [tuple(np.frombuffer(tree[name], t) for name, t in zip(_TREE, _TYPES, strict=True)) for tree in block["trees"][0].as_py()]
            yield block.select(["vec_id", "label"]), list(zip(np.split(points, PARTS, axis=1), trees, strict=True))


def _totals(batches: Iterator[pa.RecordBatch], width: int, codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and component sums of the points nearest to every entry, for one task."""
    totals = np.zeros((PARTS, codebooks.shape[1], width // PARTS + 1), np.int64)
    for _, parts in _blocks(batches, width):
        for total, entries, (points, tree) in zip(totals, codebooks, parts, strict=True):
            start, end, entry = assign(points, tree, entries)
            counted = np.column_stack([np.ones(len(points), np.int64), points[tree[0]]])
            sums = np.vstack([np.zeros_like(counted[:1]), counted.cumsum(axis=0)])
            np.add.at(total, entry, sums[end] - sums[start])
    yield pa.RecordBatch.from_pydict({"cell": np.arange(totals.size), "total": totals.ravel()})


def _codes(batches: Iterator[pa.RecordBatch], width: int, codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The code of every vector and its squared distance to what the code stands for."""
    for block, parts in _blocks(batches, width):
        size = len(parts[0][0])
        codes, error = np.zeros((size, PARTS), np.uint8), np.zeros(size, np.int64)
        for at, (entries, (points, tree)) in enumerate(zip(codebooks, parts, strict=True)):
            start, end, entry = assign(points, tree, entries)
            codes[tree[0][_ranges(start, end)], at] = np.repeat(entry, end - start)
            error += ((points - entries[codes[:, at]]) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"vec_id": block["vec_id"].flatten(), "label": block["label"].flatten(),
                                          "code": [code.tobytes().hex() for code in codes], "error": error})


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (vec_id, label, code, error), and the codebooks: part by entry by component.

    ``vectors`` has vec_id, label and embedding.  Rows without a finite vector
    are left out; without any there are no codes and no codebooks.  Codebooks
    start from the vectors with the least ids (equal ids: the lesser vector).
    The first of these sets the length: other vectors are cut or filled up
    with zeros to it, and it is filled up to a multiple of the parts.
    """
    kept, width = integers(vectors.select("vec_id", "label", "embedding"), SCALE, PARTS)
    label = kept.schema["label"].dataType.simpleString()
    coded = f"vec_id long, label {label}, code string, error long"
    if not width:
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.stack(np.split(np.array(least(kept, ENTRIES)), PARTS, axis=1))
    blocks = store(kept.mapInArrow(partial(_plant, width=width), f"vec_id array<long>, label array<{label}>, {_BLOCKS}"), "vector-trees")
    for _ in range(ROUNDS):
        summed = blocks.mapInArrow(partial(_totals, width=width, codebooks=codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total"))
        totals = np.array([total for _, total in sorted(summed.collect())]).reshape(PARTS, codebooks.shape[1], -1)
        counts = totals[:, :, :1]
        codebooks = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)
    return blocks.mapInArrow(partial(_codes, width=width, codebooks=codebooks), coded), codebooks


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add the total error of all vectors with the same label; those without a label count together."""
    coded = store(coded, "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
