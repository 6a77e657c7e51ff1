"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

Words are counted over all training documents.  The most frequent ones are the
network's vocabulary; the others share one symbol there, and the counts say how
likely each of them is.  So every text has a probability, new words included.
Tasks train copies of the network on their own documents, each document once,
and the copies are averaged after each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import gated_network as network
from shoplens.llm.text import store

#: Most frequent words whose counts every task holds; the counts of others are joined.
HELD = 1 << 17
ROUNDS = 2
#: Stands for a text's end; it holds a space, so no word equals it.
END = " "
#: The network's ids of words it doesn't know and of the end.
_OTHER, _END = 0, 1
#: Texts are taken up in portions of about this many bytes.
_PORTION = 1 << 24


@dataclass
class Vocabulary:
    """The most frequent words in order, the log10 of each count plus one half, and totals."""

    held: pa.Array
    logs: np.ndarray
    tokens: int
    words: int
    #: Tokens and distinct words that the network doesn't know.
    other_tokens: int
    other_words: int
    frequency: np.ndarray


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, int(batch.num_rows * _PORTION / max(1, batch["text"].nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and which text each belongs to; only A-Z are lower-cased, only ASCII white space separates."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves empty ones
    return words.filter(real).cast(pa.binary()), text[real.to_numpy(zero_copy_only=False)]


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of whole texts with its count, and one END per text: word, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            seen = _words(batch["text"])[0].value_counts()
            yield pa.RecordBatch.from_arrays([seen.field(0), seen.field(1)], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END.encode()], pa.binary()), pa.array([batch.num_rows], pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, held: int = HELD) -> Vocabulary:
    """The most frequent words, up to ``held`` of them, and totals over all words.

    Words as frequent as each other are held together or not at all.
    """
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    named = counts.where(F.col("word") != F.lit(END).cast("binary"))
    # The least count to hold comes from how many words have each count, which are few rows.
    above = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (named.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("above", above)
             .where(F.col("above") <= held).agg(F.min("n")).first()[0])
    top = named.where(F.col("n") >= (math.inf if least is None else least)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    ends = counts.where(F.col("word") == F.lit(END).cast("binary")).agg(F.sum("n")).first()[0] or 0
    known = top["n"].to_numpy(np.int64)[:network.WORDS - 2]
    other = tokens - int(known.sum()) - ends
    frequency = np.concatenate([[other, ends], known, np.zeros(network.WORDS - 2 - len(known))])
    held_words = pa.array(map(bytes, top["word"]), pa.binary())
    return Vocabulary(held_words, np.log10(top["n"].to_numpy(np.float64) + 0.5), tokens, words, other, words - len(known) - (ends > 0), frequency)


def _placed(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The words of texts, the text of each, its place in the vocabulary (-1: not held), and each text's ids for the network."""
    words, text = _words(texts)
    places = pc.fill_null(pc.index_in(words, value_set=vocabulary.held), -1).to_numpy().astype(np.int64)
    known = (places >= 0) & (places < network.WORDS - 2)
    ends = np.searchsorted(text, np.arange(len(texts)), side="right")
    ids = np.insert(np.where(known, places + 2, _OTHER).astype(np.int16), ends, _END)
    return words, text, places, np.split(ids, ends[:-1] + np.arange(1, len(texts)))


def fit(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> network.Weights:
    """Train the network on whole texts, each in one of the rounds."""
    weights = network.initial(words.frequency)
    names = list(weights)

    def packed(w: network.Weights, tokens: int) -> pa.RecordBatch:
        flat = np.concatenate([w[k].ravel() for k in names]).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([tokens], pa.int64())], ["weights", "tokens"])

    def unpacked(flat: np.ndarray) -> network.Weights:
        parts = np.split(flat.astype(np.float32), np.cumsum([weights[k].size for k in names])[:-1])
        return {k: p.reshape(weights[k].shape) for k, p in zip(names, parts, strict=True)}

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = weights, 0
        for batch in _portions(batches):
            *_, texts = _placed(batch["text"], words)
            own, tokens = network.train(own, texts), tokens + sum(map(len, texts))
        if tokens:
            yield packed(own, tokens)

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = 0.0, 0
        for batch in batches:
            for flat, n in zip(batch["weights"], batch["tokens"].to_pylist(), strict=True):
                total, tokens = total + n * np.frombuffer(flat.as_py(), np.float32).astype(np.float64), tokens + n
        if tokens:
            yield packed(unpacked(total / tokens), tokens)

    schema = "weights binary, tokens long"
    for number in range(rounds):
        turn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select(F.col("text").cast("string"))
        # Copies are averaged in a few tasks first, so the driver gets a handful however many there are.
        copies = turn.mapInArrow(trained, schema).repartition(8).mapInArrow(averaged, schema).collect()
        if copies:
            n = sum(c["tokens"] for c in copies)
            weights = unpacked(sum(np.frombuffer(c["weights"], np.float32).astype(np.float64) * (c["tokens"] / n) for c in copies))
    return weights


def _examined(docs: DataFrame, vocabulary: Vocabulary, weights: network.Weights) -> DataFrame:
    """Per text and word that is not held, how often it occurs; one more row for each text has its sums."""
    sums = {"n_tokens": pa.int64(), "n_held": pa.int64(), "n_other": pa.int64(),
            "held_log": pa.float64(), "other_log": pa.float64(), "network_log": pa.float64()}
    schema = pa.schema([("doc_id", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), *sums.items()])

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            size = batch.num_rows
            words, text, places, ids = _placed(batch["text"], vocabulary)
            held, other = places >= 0, places >= network.WORDS - 2
            logs = np.where(held, vocabulary.logs[places], 0) if len(vocabulary.logs) else np.zeros(len(places))
            n_words = np.bincount(text, minlength=size)
            n_held, n_known = (np.bincount(text[which], minlength=size) for which in (held, held & ~other))
            values = [n_words + 1, n_held, n_words - n_known, np.bincount(text, logs, size), np.bincount(text[other], logs[other], size),
                      network.log_likelihood(weights, ids) / math.log(10)]
            # No word is like these, and they are spread over all tasks that look words up.
            names = pc.binary_join_element_wise("", batch["doc_id"].cast(pa.string()), " ").cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names, pa.array(np.zeros(size, np.int64)), *map(pa.array, values)], schema=schema)
            rare = words.filter(pa.array(~held)).dictionary_encode()
            distinct = max(1, len(rare.dictionary))
            pairs, n = np.unique(text[~held] * distinct + rare.indices.to_numpy(), return_counts=True)
            nothing = [pa.array(np.zeros(len(pairs)), kind) for kind in sums.values()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(pairs // distinct)), rare.dictionary.take(pa.array(pairs % distinct)),
                                              pa.array(n), *nothing], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        examined, "doc_id long, word binary, n long, n_tokens long, n_held long, n_other long, held_log double, other_log double, network_log double")


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text by a model of the documents for which ``learn`` holds.

    Returns doc_id, n_tokens (words and the end), n_known (seen in training),
    train_tokens, base_score (log10 probability by smoothed word frequency)
    and score (by the recurrent model).  Null and empty texts are an end
    alone.  Rows without a doc_id are left out, and rows that share one are
    added up as parts of one document.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    training = docs.where(learn)
    counts = store(count_words(training), "word-counts")
    words = vocabulary(counts)
    weights = fit(training, words)
    end = words.frequency[_END]
    rare = F.log10(F.coalesce(F.col("c"), F.lit(0)) + 0.5) * F.col("n")
    sums = (_examined(docs, words, weights).join(counts.withColumnRenamed("n", "c"), "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_other").alias("n_other"),
        F.sum(F.col("n_held") + F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum("held_log").alias("held_log"), F.sum("other_log").alias("other_log"), F.sum("network_log").alias("network_log"),
        F.sum(rare).alias("rare_log"), F.sum((F.col("n_tokens") > 0).cast("int")).alias("ends")))
    every = math.log10(words.tokens + 0.5 * (words.words + 1))
    others = math.log10(words.other_tokens + 0.5 * (words.other_words + 1))
    return sums.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("ends") * int(end > 0)).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("held_log") + F.col("rare_log") + F.col("ends") * math.log10(end + 0.5) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("network_log") + F.col("other_log") + F.col("rare_log") - F.col("n_other") * others).alias("score"))
