"""Near duplicates by SimHash fingerprints, found with the generalised pigeonhole principle.

The bits of a fingerprint are grouped into parts, correlated ones together.
Part i gets a threshold t_i, and the thresholds add up to the allowed distance
less the number of parts plus one; then two fingerprints within the distance
differ by at most t_i bits in some part i.  Dynamic programming picks the
thresholds with the fewest estimated candidates, from bit statistics of all
fingerprints.  Each fingerprint is probed under the keys this gives and every
candidate is verified on all its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.text import store

BITS = 64
SHINGLE = 3
DISTANCE = 2
#: A key with more fingerprints than this is searched by finer keys instead of in pairs.
PAIRED = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                       for i in range(max(1, len(words) - shingle + 1))], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (long) of every whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def _joint_ones(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits set, for all pairs of bits."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["at", "n"])

    sums = distinct.select("fingerprint").mapInArrow(counted, "at int, n double").groupBy("at").agg(F.sum("n").alias("n"))
    joint = np.zeros(BITS * BITS)
    for row in sums.collect():  # one per pair of bits
        joint[row["at"]] = row["n"]
    return joint.reshape(BITS, BITS)


def _correlated_parts(joint: np.ndarray, n: float, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each next to the bits it goes along with most."""
    ones = np.diag(joint) / n
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    along = np.abs(joint / n - np.outer(ones, ones)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts):
        part = [max(left, key=lambda b: sum(along[b, c] for c in left))]
        left -= {*part}
        while len(part) < BITS * (k + 1) // parts - BITS * k // parts:
            part.append(max(left, key=lambda b: along[b, part].sum()))
            left.remove(part[-1])
        out.append(part)
    return out


def _agreeing(joint: np.ndarray, n: float, part: list[int], most: int) -> np.ndarray:
    """Chance that two fingerprints differ by 0, 1 .. ``most`` bits in a part; each bit depends on the one before."""
    p11 = joint / n
    ones = np.diag(p11)

    def differ(a: int, b: int) -> np.ndarray:
        both, only_a, only_b = p11[a, b], ones[a] - p11[a, b], ones[b] - p11[a, b]
        d_both = 2 * (both * (1 - ones[a] - ones[b] + both) + only_a * only_b)
        d_a, d_b = 2 * ones[a] * (1 - ones[a]), 2 * ones[b] * (1 - ones[b])
        return np.maximum(np.array([[1 - d_a - d_b + d_both, d_b - d_both], [d_a - d_both, d_both]]), 0)

    first = 2 * ones[part[0]] * (1 - ones[part[0]])
    state = np.zeros((2, most + 2))
    state[0, 0], state[1, 1] = 1 - first, first
    for a, b in zip(part, part[1:], strict=False):
        step = differ(a, b)
        step = step / np.maximum(step.sum(axis=1, keepdims=True), 1e-12)
        after = np.zeros_like(state)
        after[0] = step[0, 0] * state[0] + step[1, 0] * state[1]
        after[1, 1:] = (step[0, 1] * state[0] + step[1, 1] * state[1])[:-1]
        state = after
    return np.cumsum(state.sum(axis=0))[:most + 1]


def allocate(joint: np.ndarray, n: float, distance: int = DISTANCE) -> list[int]:
    """Masks of the bits to compare, one per probe: two fingerprints within ``distance`` agree under some mask."""
    best: tuple[float, list[int]] = (float("inf"), [])
    for count in range(1, distance + 2):
        parts = _correlated_parts(joint, n, count)
        # Costs by the sum of thresholds so far; -1 leaves a part out.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            chance, after = _agreeing(joint, n, part, distance), {}
            for total, (cost, chosen) in reached.items():
                for t in range(-1, distance + 1):
                    probes = comb(len(part), t) if t >= 0 else 0
                    candidates = n * n / 2 * chance[t] if t >= 0 else 0
                    price = cost + probes * (n + candidates)
                    if price < after.get(total + t, (float("inf"), []))[0]:
                        after[total + t] = (price, [*chosen, t])
            reached = after
        price, thresholds = reached[distance - count + 1]
        if price < best[0]:
            masks = [sum(1 << b for b in part) - sum(1 << b for b in loose)
                     for part, t in zip(parts, thresholds, strict=True) if t >= 0 for loose in combinations(part, t)]
            best = (price, masks)
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keys(masks: list[int]) -> Column:
    listed = F.array(*[F.lit(_signed(m)).cast("long") for m in masks])
    return F.explode(F.transform(listed, lambda m, i: F.struct(
        i.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits"))))


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``distance`` bits of each other."""
    joint, n = _joint_ones(distinct), distinct.count()
    masks = allocate(joint, max(n, 1), distance)
    probes = distinct.select("fingerprint", _keys(masks).alias("key")).select("fingerprint", "key.*")
    sizes = probes.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = store(probes.join(sizes, ["mask", "bits"]), "simhash-probes")
    few = sized.where(F.col("n") <= PAIRED).select("mask", "bits", "fingerprint")
    a, b = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    paired = a.join(b, ["mask", "bits"]).where((F.col("a") < F.col("b")) & near).select("a", "b")
    # Equal but for ``distance`` given bits means near; under such a key lie few distinct fingerprints, however many share a part.
    hot = sized.where(F.col("n") > PAIRED)
    if hot.isEmpty():
        return paired
    everything = (1 << BITS) - 1
    fine = [everything - sum(1 << b for b in loose) for loose in combinations(range(BITS), distance)]
    grouped = (hot.select("fingerprint").distinct().select("fingerprint", _keys(fine).alias("key"))
               .groupBy("key").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    return paired.unionByName(grouped.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked: doc_id, fingerprint (hex), component_id.

    ``component_id`` is the least doc_id that links lead to, the document's
    own included.  Texts without words (null, empty, blank) have fingerprint
    zero and are linked like any other.  Rows without a doc_id are left out;
    each other row comes back once.
    """
    found = store(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle), "simhash-fingerprints")
    classes = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-classes")
    joined = components(links(classes, distance))
    members = classes.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = members.join(least, "component").select("fingerprint", "component_id")
    return (found.join(labels, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
