"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; every other piece
is an item of a bin-packing problem, solved by a grouping genetic algorithm.
A solution's genes are its sequences.  Crossover puts the fullest sequences of
one parent into the other and removes the documents that are now there twice
with the sequences that held them.  Displaced documents take the place of smaller
ones where that fills a sequence better; the rest is placed by best fit.  The
search ends at the fewest sequences possible, or when it no longer saves any.

The corpus is dealt into blocks of documents.  Several islands evolve each
block from different seeds; between epochs each island's best solution
migrates to the others of its block.  Sequences that stay open when a block is
done are few: their documents meet in new blocks until one block is left.
"""

from __future__ import annotations

import os
import random
import unicodedata
from bisect import bisect, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.memo import Memo
from shoplens.llm.text import store

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
#: Ends every document.
SEPARATOR = 1
#: Pieces in a block, which one task packs.
BLOCK = 8192
#: Sequences that a block's tokens fill, on average at least.
LEAST_SEQUENCES = 16
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
#: Generations without a sequence saved after which an island rests.
PATIENCE = 20
#: One sequence in this many is opened in each new solution, whether or not the parents disagree.
OPENED = 50
#: A sequence this full is done; of the others, this share of a block's emptiest is opened again when blocks meet.
FULL = 0.998
REOPENED = 0.125
#: Words that a Python worker remembers, and as many from before; they take about 100 MB in all.
REMEMBERED = 300_000
#: Bits of a sequence's number: level, block, bin.
_LEVEL_AT, _BLOCK_AT = 56, 20

#: Beginnings of special tokens, and separators that Python takes for white space but the tokenizer doesn't.
_UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
#: The tokenizer's letters for bytes: printable ones stand for themselves, the others follow from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


class _Encoder:
    """The tokenizer with a memo of words, which it treats independently of each other."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._word = Memo(self._encode_word, REMEMBERED)

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():
            mapped = [word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS)]
        elif word[:-1].isalpha() and word[-1] in ".,:;!?":
            return self._word[word[:-1]] + self._word[word[-1]]
        else:
            mapped = [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        return np.array([t.id for piece in mapped for t in self._model.tokenize(piece)], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, the separator last."""
        end = np.array([SEPARATOR], "<u4").tobytes()
        if any(mark in text for mark in _UNUSUAL):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + end
        text = unicodedata.normalize("NFC", text)
        # The tokenizer lower-cases each letter by itself, str.lower() looks at a final sigma's neighbours.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return b"".join([*map(self._word.__getitem__, text.split()), end])


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise whole texts and cut them: doc_id, piece, start, length, ids (little-endian 32-bit).

    Null and empty texts give one piece that holds only the separator.
    ``tokenizer`` is a file that each executor can read; by default the one in
    the folder that TOKENIZER_DIR names there.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                rows: list[tuple] = []
                batch = whole.slice(first, 1000)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    ids = encode(text.as_py() or "")
                    for piece, start in enumerate(range(0, len(ids) // 4, length)):
                        part = ids[4 * start:4 * (start + length)]
                        rows.append((doc_id, piece, start, len(part) // 4, part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


class _Sequences:
    """Bins that can be found by the room they have left."""

    def __init__(self, length: int):
        self.length = length
        self._open: list[list[list[int]]] = [[] for _ in range(length + 1)]
        self._rooms = 0  # bit r is set if a bin has room r

    def add(self, items: list[int], room: int) -> None:
        self._open[room].append(items)
        self._rooms |= 1 << room

    def best_fit(self, item: int, size: int) -> None:
        """Put an item where it leaves the least room."""
        fitting = self._rooms >> size
        if not fitting:
            self.add([item], self.length - size)
            return
        room = size + (fitting & -fitting).bit_length() - 1
        items = self._open[room].pop()
        if not self._open[room]:
            self._rooms &= ~(1 << room)
        items.append(item)
        self.add(items, room - size)

    def solution(self) -> list[tuple[int, list[int]]]:
        """Room left and items of each bin, the fullest first."""
        return [(room, items) for room, bins in enumerate(self._open) for items in bins]


def _fitness(solution: list[tuple[int, list[int]]]) -> tuple[int, int]:
    """Fewer sequences first; among equals, room gathered in few of them."""
    return len(solution), -sum(room * room for room, _ in solution)


def _placed(order: list[int], sizes: list[int], length: int, kept: list[tuple[int, list[int]]]) -> list:
    bins = _Sequences(length)
    for room, items in kept:
        bins.add(list(items), room)
    for item in order:
        bins.best_fit(item, sizes[item])
    return bins.solution()


def _exchanged(bins: list, loose: list[int], sizes: list[int]) -> tuple[list, list[int]]:
    """Put loose items in place of one or two smaller ones that leave more room, which become loose."""
    waiting, exchanged = sorted((sizes[item], item) for item in loose), []
    for room, items in bins:
        best = (0, 0, set())  # tokens gained, place of the loose item, items that leave
        if room:
            for first, second in combinations_with_replacement(items, 2):
                leaving = {first, second}
                freed = sum(sizes[item] for item in leaving)
                at = bisect(waiting, (freed + room, len(sizes))) - 1
                if at >= 0 and waiting[at][0] - freed > best[0]:
                    best = (waiting[at][0] - freed, at, leaving)
        gained, at, leaving = best
        if gained:
            items = [item for item in items if item not in leaving] + [waiting.pop(at)[1]]
            for item in leaving:
                insort(waiting, (sizes[item], item))
        exchanged.append((room - gained, items))
    return exchanged, [item for _, item in waiting]


def _crossed(mother: list, father: list, sizes: list[int], length: int, rng: random.Random) -> list:
    """The father's fullest bins, the mother's that share nothing with them, and the rest where it fits best."""
    injected = father[:rng.randint(1, max(1, len(father) // 2))]
    taken = {item for _, items in injected for item in items}
    opened = set(rng.sample(range(len(mother)), -(-len(mother) // OPENED)))
    kept, displaced = list(injected), []
    for at, (room, items) in enumerate(mother):
        if at not in opened and taken.isdisjoint(items):
            kept.append((room, items))
        else:
            displaced += [item for item in items if item not in taken]
    kept, displaced = _exchanged(kept, displaced, sizes)
    displaced.sort(key=lambda item: -sizes[item])
    return _placed(displaced, sizes, length, kept)


def evolve(sizes: list[int], length: int, seed: int, elites: list[list[int]]) -> list[int]:
    """Pack items by the genetic algorithm; ``elites`` and the result give each item's bin."""
    rng = random.Random(seed)
    order = sorted(range(len(sizes)), key=lambda item: -sizes[item])
    population = []
    for elite in elites:
        bins: dict[int, list[int]] = {}
        for item, number in enumerate(elite):
            bins.setdefault(number, []).append(item)
        population.append(sorted((length - sum(sizes[i] for i in items), items) for items in bins.values()))
    least, idle = -(-sum(sizes) // length), 0
    while len(population) < POPULATION and all(len(solution) > least for solution in population):
        # Almost descending: each member breaks the order in its own way.
        jitter = {item: sizes[item] * (1 + 0.1 * len(population) * rng.random()) for item in order}
        population.append(_placed(sorted(order, key=lambda item: -jitter[item]), sizes, length, []))
    population.sort(key=_fitness)
    while len(population[0]) > least and idle < PATIENCE:
        fewest = len(population[0])
        population[-1] = _crossed(*rng.sample(population, 2), sizes, length, rng)
        population.sort(key=_fitness)
        idle = 0 if len(population[0]) < fewest else idle + 1
    found = [0] * len(sizes)
    for number, (_, items) in enumerate(min(population, key=_fitness)):
        for item in items:
            found[item] = number
    return found


def _packed_blocks(items: DataFrame, length: int, blocks: int) -> DataFrame:
    """Deal items (doc_id, piece, length) into blocks and pack each: adds block and bin."""
    schema = "block int, island int, doc_id long, piece int, length long, bin int"

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        elites = [list(e) for e in zip(*rows["elites"], strict=True)] if len(rows) else []
        found = evolve(rows["length"].tolist(), length, int(key[0]) * ISLANDS + int(key[1]), elites)
        return rows.assign(bin=found)[["block", "island", "doc_id", "piece", "length", "bin"]]

    dealt = items.select(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int").alias("block"),
                         "doc_id", "piece", "length", F.array().cast("array<int>").alias("elites"))
    for _ in range(EPOCHS):
        islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        evolved = islands.groupBy("block", "island").applyInPandas(island, schema)
        dealt = evolved.groupBy("block", "doc_id", "piece", "length").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("island", "bin"))), lambda x: x["bin"]).alias("elites"))
    bins = [F.max(F.col("elites")[i]).alias(f"_{i}") for i in range(ISLANDS)]
    best = dealt.groupBy("block").agg(*bins)
    least = F.least(*[F.col(f"_{i}") for i in range(ISLANDS)])
    winner = F.coalesce(*[F.when(F.col(f"_{i}") == least, i) for i in range(ISLANDS)])
    return (dealt.join(best.select("block", winner.alias("winner")), "block")
            .select("block", "doc_id", "piece", "length", F.col("elites")[F.col("winner")].alias("bin")))


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, block: int = BLOCK) -> DataFrame:
    """Assign pieces (doc_id, piece, length) to sequences: adds sequence_id and offset.

    Each sequence holds at most ``length`` tokens and its offsets leave no
    gap.  Other columns are dropped; an empty table gives an empty one.
    Pieces must be unique by (doc_id, piece) and are read more than once, so
    pass a stored table.
    """
    columns = ["doc_id", "piece", "length"]
    full = (pieces.where(F.col("length") >= length)
            .select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    items, done, level, before = pieces.where(F.col("length") < length).select(*columns), None, 0, None
    while True:
        count, tokens = items.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        # However short its pieces are, a block fills many sequences: only the emptiest are opened again.
        blocks = max(1, min(-(-count // block), tokens // (LEAST_SEQUENCES * length)))
        packed = store(_packed_blocks(items, length, blocks), f"packing-level-{level}")
        number = F.lit(level << _LEVEL_AT).bitwiseOR(F.shiftleft(F.col("block").cast("long"), _BLOCK_AT)).bitwiseOR(F.col("bin"))
        labelled = packed.select(*columns, "block", "bin", number.alias("sequence_id"))
        last, before = blocks == 1 or count == before, count
        if not last:
            fill = packed.groupBy("block", "bin").agg(F.sum("length").alias("fill"))
            emptiest = F.percent_rank().over(Window.partitionBy("block").orderBy("fill", "bin")) < REOPENED
            reopened = fill.withColumn("emptiest", emptiest).where(F.col("emptiest") & (F.col("fill") < FULL * length))
            items = labelled.join(reopened, ["block", "bin"], "left_semi").select(*columns)
            labelled = labelled.join(reopened, ["block", "bin"], "left_anti")
        labelled = labelled.select(*columns, "sequence_id")
        done = labelled if done is None else done.unionByName(labelled)
        if last:
            break
        level += 1
    preceding = Window.partitionBy("sequence_id").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return full.unionByName(done.withColumn("offset", F.coalesce(F.sum("length").over(preceding), F.lit(0))))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents and pack them: where each piece of each document lies.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Null and empty texts hold only the separator.  Rows without a doc_id are
    left out, and of rows that share one only the first met is packed.
    """
    pieces = store(token_pieces(docs.where(F.col("doc_id").isNotNull()), tokenizer, length)
                   .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
                   .dropDuplicates(["doc_id", "piece"]), "packing-pieces")
    return (pieces.join(pack(pieces, length).drop("length"), ["doc_id", "piece"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
