"""Prefix counts against the tokenizer library.  The texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import token_counts

PIECES = ["a", "b", " ", "  ", "\n", "\t", "'re", "'s", "'l", "don't", "é", "中", "😀", "<|endoftext|>", "<|end", "12", "!!", "ing",
          "the ", " ", "՘", "\r\n", "x", "-", "​", " Hello", "'"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_every_prefix_counts_as_the_library_counts_it(path):
    counter, library, rng = token_counts.PrefixCounter(path), Tokenizer.from_file(path), random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        wanted = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.counts(text).tolist() == wanted, repr(text)


def test_long_runs_of_letters(path):
    text = "".join(random.Random(2).choices("abcdefgh", k=200_000))
    assert token_counts.PrefixCounter(path).counts(text)[-1] == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_budget_questions_agree_with_stored_counts(docs, nothing, path):
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("text", token_counts.prefix_counts(F.col("text")).alias("counts"), token_counts.measure(F.col("text"), 60).alias("m"))
    found = counted.select("text", "m", token_counts.longest_prefix(F.col("counts"), 60).alias("fits"),
                           token_counts.tokens_within(F.col("counts"), F.length(text)).alias("total"),
                           token_counts.tokens_within(F.col("counts"), 10).alias("start")).collect()
    library = Tokenizer.from_file(path)
    for r in found:
        text = r.text or ""
        assert r.total == r.m.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert r.start == len(library.encode(text[:10], add_special_tokens=False).ids)
        assert r.fits == r.m.fitting_chars
        assert len(library.encode(text[:r.fits], add_special_tokens=False).ids) <= 60
        assert r.fits == len(text) or len(library.encode(text[:r.fits + 1], add_special_tokens=False).ids) > 60
    assert nothing.select(token_counts.measure(F.col("text"), 1)).count() == 0
