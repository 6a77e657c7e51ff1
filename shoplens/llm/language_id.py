"""Language identification with string kernels.

Two texts are as alike as the share of byte n-grams (several lengths blended)
that are present in both.  A bounded sample of labelled documents trains kernel
ridge regression, one language against the rest, on the Nystroem features that
a set of landmark documents spans.  The model is linear in the landmarks'
kernels, so a batch of documents is scored by one product of its presence
matrix with the landmarks' weighted presence.  Long texts fill most n-gram
slots in any language, so they are scored in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Presence is recorded in this many hashed n-gram slots.
SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS
LENGTHS = (2, 3, 4)
#: Labelled documents to learn from and landmarks, per language.
SAMPLE, LANDMARKS = 250, 50
RIDGE = 1e-3
UNKNOWN = "und"
#: Characters that are scored at once; longer texts get the mean of their pieces.
PIECE = 2000
_BATCH = 128


def pieces(text: str) -> list[str]:
    """A text in as few pieces of about equal length as ``PIECE`` allows."""
    n = max(1, -(-len(text) // PIECE))
    return [text[i * len(text) // n:(i + 1) * len(text) // n] for i in range(n)]


def presence(text: str) -> np.ndarray:
    """Which n-gram slots a text fills."""
    found = np.zeros(SLOTS, bool)
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = data
    for n in range(2, max(LENGTHS) + 1):
        if len(data) < n:
            break
        grams = (grams[:-1] << np.uint32(8)) | data[n - 1:]
        if n in LENGTHS:
            found[((grams + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)] = True
    return found


@dataclass
class LanguageModel:
    """Languages and, for every n-gram slot, its weight for each of them."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: np.ndarray) -> np.ndarray:
        """Regression values, near 1 for the right language and 0 for others, known or not."""
        return texts @ self.weights / np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))

    def score_whole(self, texts: list[str]) -> np.ndarray:
        """Mean regression values of the pieces of each text."""
        total, counts = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        cut = ((i, piece) for i, text in enumerate(texts) for piece in pieces(text))
        while part := list(islice(cut, _BATCH)):
            rows = [i for i, _ in part]
            np.add.at(total, rows, self.score(np.array([presence(piece) for _, piece in part], np.float32)))
            np.add.at(counts, rows, 1)
        return total / counts


def train(texts: np.ndarray, labels: list[str], landmarks: np.ndarray) -> LanguageModel:
    """Kernel ridge regression of presence rows, with ``landmarks`` (a mask of rows) for the Nystroem features.

    ``texts`` is scaled in place.
    """
    unit = texts
    unit /= np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))
    chosen = unit[landmarks]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-6 * values.max()))
    features = unit @ chosen.T @ root
    languages = sorted(set(labels))
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, 0.0)
    # Rare languages count as much as common ones.
    weight = np.sqrt(1 / np.array([labels.count(x) for x in labels]))[:, None]
    a, b = features * weight, targets * weight
    solved = np.linalg.solve(a.T @ a + RIDGE * np.eye(a.shape[1]), a.T @ b)
    return LanguageModel(languages, (chosen.T @ (root @ solved)).astype(np.float32))


def fit(labelled: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Learn from documents with a non-null ``lang``; None if there are none.

    At most ``sample`` documents per language, chosen by a hash of their id,
    reach the driver, as the bits of one piece each.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
           .select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.row_number().over(order).alias("_rank"))
           .where(F.col("_rank") <= sample).select("_id", "_rank"))
    chosen = labelled.join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("_rank", "lang", "text")  # bounded by sample

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence(pieces(t.as_py())[0])).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["_rank"], batch["lang"], pa.array(packed, pa.binary())], ["rank", "lang", "bits"])

    rows = sorted(chosen.mapInArrow(bits, "rank int, lang string, bits binary").collect(), key=lambda r: (r["lang"], r["rank"]))
    if not rows:
        return None
    texts = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8)).reshape(len(rows), SLOTS).astype(np.float32)
    return train(texts, [r["lang"] for r in rows], np.array([r["rank"] <= landmarks for r in rows]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from its whole text.

    The score is near 0 for texts unlike any language that the model knows.
    Null texts and texts without letters are ``und`` with score 0, as is
    everything if there is no model.  Columns of those names are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            languages, scores = [], []
            for at in range(0, len(texts), _BATCH):
                part = [t or "" for t in texts[at:at + _BATCH].to_pylist()]
                lettered = [model is not None and any(map(str.isalpha, t)) for t in part]
                names, best = [UNKNOWN] * len(part), np.zeros(len(part))
                if any(lettered):
                    rows = np.flatnonzero(lettered)
                    values = model.score_whole([part[i] for i in rows])
                    best[rows] = np.clip(values.max(axis=1), 0, 1)
                    for i, k in zip(rows, values.argmax(axis=1), strict=True):
                        names[i] = model.languages[k]
                languages += names
                scores += best.tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # A filter on the result would otherwise run the function a second time, in workers of its own.
    once = predicted.asNondeterministic()
    columns = [c for c in kept.columns if c != "_predicted"]
    return (kept.withColumn("_predicted", once(F.col("text").cast("string")))
            .select(*columns, "_predicted.lang_pred", "_predicted.score"))
