"""Exact token counts at every prefix of a text, for a byte-level BPE tokenizer.

How a prefix is merged ends in exactly one token that can stand beside the last
token of what precedes it.  So the count of a prefix is one more than the count
of a shorter one, and a single pass gives all of them.  Once they are known, any
question about truncation or a token budget is a look-up: no part of the text is
encoded again.
"""

from __future__ import annotations

import json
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
from tokenizers.pre_tokenizers import ByteLevel

from shoplens.llm.memo import Memo

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a text is split before merging; no token crosses a piece.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_GAP = regex.compile(r"\s{2,}(?=\S)")
#: Pieces, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 120_000


def _bytes_of_characters() -> dict[str, str]:
    """The tokenizer file writes each byte as one visible character: bytes that are none follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): chr(b) for b in visible} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts tokens as the tokenizer of a file does; the file has no normalizer, and its special tokens are plain strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        as_bytes = str.maketrans(_bytes_of_characters())
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        number = {chr(b): b for b in range(256)}
        self._joined: dict[tuple[int, int], int] = {}  # tokens made by merging are numbered in the order of their merges
        self._halves = dict.fromkeys(range(256))
        for made, (a, b) in enumerate(merges, 256):
            left, right = a.translate(as_bytes), b.translate(as_bytes)
            halves = number[left], number[right]
            # A token that several merges make, or whose halves merge otherwise, comes from the first that works.
            if left + right not in number and self._stay_apart(*halves):
                number[left + right], self._halves[made] = made, halves
            self._joined[halves] = number.get(left + right, made)
        self._tokens = ahocorasick.Automaton()
        for token, made in number.items():
            self._tokens.add_word(token, (made, len(token)))
        self._tokens.make_automaton()
        self._special = [t["content"] for t in stored["added_tokens"]]
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._fits = Memo(lambda pair: self._stay_apart(*pair), REMEMBERED)
        self._steps = Memo(self._steps_of, REMEMBERED)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbours as they are: no merge at their seam comes before those that make them."""
        before = len(self._joined) + 256
        while True:
            if self._joined.get((left, right), before) < before:
                return False
            if left > right and left > 255:
                before, left = left, self._halves[left][1]
            elif right > 255:
                before, right = right + 1, self._halves[right][0]  # of equal merges the one at the seam is first
            else:
                return True

    def _counts_of(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a piece."""
        data = piece.encode("utf-8").decode("latin-1")
        counts, last, fits = [0] * (len(data) + 1), [0] * (len(data) + 1), self._fits
        for at, (token, size) in self._tokens.iter(data):
            end, start = at + 1, at + 1 - size
            if not counts[end] and (not start or fits[last[start], token]):
                counts[end], last[end] = counts[start] + 1, token
        if len(data) > len(piece):  # only whole characters are prefixes
            counts = [counts[end] for end in np.cumsum([0, *(len(c.encode("utf-8")) for c in piece)])]
        if len(piece) == 3 and piece[0] == "'" and piece[1].isalpha():
            counts[2] = 2  # a contraction cut short is an apostrophe and a letter
        return counts[1:]

    def _steps_of(self, piece: str) -> bytes:
        counts = self._counts_of(piece)
        return array("i", [b - a for a, b in zip([0, *counts], counts, strict=False)]).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        """Counts for a text without special tokens."""
        if text.replace("\n", "").isprintable():
            pieces = SPLIT.findall(text)
        else:  # what a character is may depend on the library's Unicode version
            pieces = [text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)]
        counts = np.frombuffer(b"".join([b"\0\0\0\0", *map(self._steps.__getitem__, pieces)]), np.int32).cumsum(dtype=np.int32)
        for gap in _GAP.finditer(text):  # the last space goes with the next word, but not if the text ends here
            counts[gap.end()] = counts[gap.start()] + self._steps_total(gap[0])
        return counts

    def _steps_total(self, piece: str) -> int:
        return int(np.frombuffer(self._steps[piece], np.int32).sum())

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of a text, each as if the text ended there."""
        if not any(s in text for s in self._special):
            return self._plain(text)
        parts, start, before = [np.zeros(1, np.int32)], 0, 0
        for special in self._specials.finditer(text):
            cut = self._plain(text[start:special.end() - 1])  # a special token cut short is ordinary text
            whole = cut[special.start() - start] + 1
            parts.append(before + np.append(cut[1:], whole).astype(np.int32))
            start, before = special.end(), before + int(whole)
        return np.concatenate([*parts, before + self._plain(text[start:])[1:]])


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def prefix_counts(text: Column, tokenizer_path: str | None = None) -> Column:
    """``array<int>`` with the token count of every prefix of a text, from the empty one to the whole text.

    Null and empty texts have only the empty prefix.  ``tokenizer_path`` is
    read by each executor and defaults to a file in the folder that
    TOKENIZER_DIR names there.
    """

    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(_path(tokenizer_path))
        for texts in batches:
            found = [counter.counts(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return count(text)


def tokens_within(counts: Column, chars: Column | int) -> Column:
    """Tokens of the first ``chars`` characters, by the text's prefix counts; of the whole text if it is shorter."""
    return F.get(counts, F.least(F.lit(chars) if isinstance(chars, int) else chars, F.size(counts) - 1))


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters in the longest prefix of at most ``budget`` tokens, by the text's prefix counts."""
    return F.array_max(F.transform(counts, lambda n, chars: F.when(n <= budget, chars)))


def measure(text: Column, budget: int, tokenizer_path: str | None = None) -> Column:
    """Struct of a text's n_tokens, and fitting_chars: the length of its longest prefix of at most ``budget`` tokens.

    Gives what the prefix counts say without sending them out of the Python
    worker.  Null and empty texts have zeros.
    """

    @F.arrow_udf("struct<n_tokens: long, fitting_chars: long>")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(_path(tokenizer_path))
        for texts in batches:
            totals, fitting = [], []
            for text in texts:
                counts = counter.counts(text.as_py() or "")
                totals.append(int(counts[-1]))
                fitting.append(len(counts) - 1 - int((counts[::-1] <= budget).argmax()))
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "fitting_chars"])

    return summarize(text)
