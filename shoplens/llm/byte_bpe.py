"""Byte-level BPE encoding and decoding of whole texts.

Bytes are mapped to Latin-1 characters so that an Aho-Corasick automaton can
report every vocabulary token in a piece.  The encoder walks the piece, tries
the longest token first and steps back where two neighbours could not stand
side by side after merging.  Whether two tokens fit is memoised, so a piece
takes linear time and gets exactly the tokens that merging by rank gives.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.memo import Memo

#: How a text is split before merging; no token crosses a piece.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Words, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 120_000


def read_ranks(path: str) -> dict[str, int]:
    """Tokens, their bytes as Latin-1 characters, with their merge ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts with a vocabulary of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[str, int], split: str = SPLIT):
        self.ranks = ranks
        self.token = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(split)
        self._fits = Memo(lambda pair: self._stay_apart(*pair), REMEMBERED)
        self._halves: dict[int, tuple[int, int]] = {}  # the last merge that makes a token
        self._automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            halves = self._last_merge(token)
            if len(halves) == 2:
                self._halves[rank] = (halves[0], halves[1])
            if len(halves) < 3:  # else merging never makes this token
                self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        most = max(self.token)
        self._size = [len(self.token.get(rank, "")) for rank in range(most + 1)]
        self._reach = max(self._size)
        self._shorter = [-1] * (most + 1)  # the longest token that begins a token
        for token, rank in self.ranks.items():
            heads = (token[:n] for n in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next((self.ranks[h] for h in heads if h in self._automaton), -1)
        self._piece = Memo(self._encode_piece, REMEMBERED)
        self._after_space = Memo(lambda word: self._pieces(" " + word), REMEMBERED)
        self._at_start = Memo(self._pieces, REMEMBERED)

    def _last_merge(self, token: str) -> list[int]:
        """The parts of a token before its last merge: one for a byte, over two if merging gets stuck."""
        parts, unknown = list(token), len(self.ranks) + 1
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, unknown), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == unknown:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are.

        Their merges are undone from the latest to the earliest.  If at some
        point the parts at the seam had a merge of their own that comes
        before the one just undone, merging would have joined them.
        """
        before = len(self.ranks) + 1
        while True:
            if self.ranks.get(self.token[left] + self.token[right], before) < before:
                return False
            of_left = left if left in self._halves else -1
            of_right = right if right in self._halves else -1
            if of_left > of_right:
                before, left = left, self._halves[left][1]
            elif of_right >= 0:
                before, right = right + 1, self._halves[right][0]  # of equal merges the one at the seam is first
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        whole = self.ranks.get(text)
        if whole is not None:
            return array("i", [whole]).tobytes()
        longest, size, shorter, fits = self._automaton.iter_long, self._size, self._shorter, self._fits
        path: list[int] = []
        last, position, length, closed = -1, 0, len(text), set()
        reach = self._reach  # no token is longer, so what follows doesn't matter
        rank = next(longest(text[:reach]))[1]  # the longest token here
        while True:
            end = position + size[rank]
            if end not in closed and (last < 0 or fits[last, rank]):
                path.append(rank)
                if end == length:
                    break
                last, position = rank, end
                rank = next(longest(text[position:position + reach]))[1]
            elif shorter[rank] >= 0:
                rank = shorter[rank]
            else:
                closed.add(position)  # no tokens lead on from here, so the one before was too long
                rank = path.pop()
                last = path[-1] if path else -1
                position -= size[rank]
        return array("i", path).tobytes()

    def _pieces(self, text: str) -> bytes:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self._piece[text]  # one piece
        return b"".join(map(self._piece.__getitem__, self._split.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids as native 32-bit integers."""
        if not text:
            return b""
        newline, out = self._piece["\n"], []
        for line in text.split("\n"):
            first, *rest = words = line.split(" ")
            if "" in words or not line.isprintable():
                return self._pieces(text)  # white space that stands together is split as one
            out += [newline, self._at_start[first], *map(self._after_space.__getitem__, rest)]
        return b"".join(out[1:])


class TokenBytes:
    """The bytes of every token, end to end."""

    def __init__(self, ranks: dict[str, int]):
        token = {rank: token for token, rank in ranks.items()}
        listed = [token.get(rank, "") for rank in range(max(token) + 1)]
        self._ends = np.cumsum([0, *map(len, listed)])
        self._bytes = np.frombuffer("".join(listed).encode("latin-1"), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        starts, ends = self._ends[ids], self._ends[ids + 1]
        sizes = ends - starts
        done = np.cumsum(sizes)
        total = int(done[-1]) if len(done) else 0
        return self._bytes[np.arange(total) + np.repeat(starts - (done - sizes), sizes)].tobytes()


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> ByteBpe:
    return ByteBpe(read_ranks(ranks_path))


@lru_cache(maxsize=1)
def _decoder(ranks_path: str) -> TokenBytes:
    return TokenBytes(read_ranks(ranks_path))


def _path(ranks_path: str | None) -> str:
    return ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of a text as ``array<int>``; none for null and empty texts.

    ``ranks_path`` is read by each executor and defaults to the rank file in
    the folder that TOKENIZER_DIR names there.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _encoder(_path(ranks_path))
        for texts in batches:
            ids = [bpe.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return token_ids(text)


def decode(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that token ids stand for; empty for null."""

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _decoder(_path(ranks_path))
        for lists in batches:
            yield pa.array([tokens.decode(x.values.to_numpy()) if x.is_valid else b"" for x in lists], pa.binary())

    return token_bytes(ids)
