import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string, `group` int"
SYLLABLES = {"en": "the ing and ion ent her for tha".split(), "de": "sch ung ein ich der ver zu keit".split()}


def prose(rng: random.Random, lang: str, n: int) -> str:
    """Invented words of a language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Invented documents, odd ones among them, with extra columns whose names operators use themselves."""
    rng = random.Random(3)
    texts = [prose(rng, lang, rng.randint(60, 300)) for lang in ("en", "de") for _ in range(40)]
    texts += [None, "", " \t\n", "one", "12 34", "x" * 30_000, prose(rng, "en", 9_000), texts[0], texts[0], texts[1] + " more", "ÀΣ é 中文 😀\n\nß"]
    langs = ["en"] * 40 + ["de"] * 40 + [None] * 11
    rows = [(i, t, lang, None if i % 9 == 0 else "web", len(t or ""), 0.5, "x", 1) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
