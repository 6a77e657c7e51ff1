"""Every operator against a brute-force version, a round trip or held-out rows."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import (
    byte_bpe,
    components,
    fingerprints,
    gated_network,
    language_id,
    language_model,
    packing,
    personal_data,
    quality_rules,
    rule_ensemble,
    sharding,
    simhash,
)
from tests.llm.conftest import prose


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_language_is_found_in_unseen_documents(docs, nothing):
    model = language_id.fit(docs.where("doc_id % 4 != 2"))
    rows = language_id.identify(docs, model).collect()
    assert all(r.lang_pred == r.lang for r in rows if r.lang and r.doc_id % 4 == 2)
    assert {r.lang_pred for r in rows if not re.search(r"[^\W\d_]", r.text or "")} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == docs.count()
    assert language_id.fit(nothing) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_language_filter_does_not_examine_texts_twice(docs):
    found = language_id.identify(docs, language_id.fit(docs))
    plan = found.where("score > 0.5 and lang_pred != 'und'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_packing_is_whole_and_tight(docs, nothing):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    ids = {i: [*encoder.encode(t, add_special_tokens=False).ids, packing.SEPARATOR] for i, t in texts_of(docs).items()}
    pieces = packing.token_pieces(docs).collect()
    found = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == ids
    packed = packing.packed_documents(docs.unionByName(docs.limit(5))).collect()
    assert len(packed) == len(pieces)
    sequences = collections.defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        assert [at for at, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= packing.SEQUENCE_LENGTH
    assert len(sequences) <= -(-sum(map(len, ids.values())) // packing.SEQUENCE_LENGTH) + 1
    assert packing.packed_documents(nothing).count() == 0


def test_blocks_of_leftovers_meet_again(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 100) for _ in range(600)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "doc_id long, piece int, length long").cache()
    fill = packing.pack(pieces, length=100, block=100).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert max(r.n for r in fill) <= 100 and sum(r.n for r in fill) == sum(sizes)
    assert len(fill) <= 1.05 * sum(sizes) / 100


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_count_exactly_and_reject_outliers(spark, docs, nothing):
    rng = random.Random(1)
    odd = ["a b c a b c d a b c", "x\nx\n\n \n x\nx", "# a| b\x0bc"] + ["### ".join(prose(rng, "en", 90).split()) for _ in range(3)]
    extra = spark.createDataFrame([(1000 + i, t, "en", "web") for i, t in enumerate(odd)], "doc_id long, text string, lang string, source string")
    every = docs.select("doc_id", "text", "lang", "source").unionByName(extra)
    texts, rows = texts_of(every), quality_rules.judge(every).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert all(r.kept for r in rows if r.doc_id < 80)
    assert not any(r.kept for r in rows if r.doc_id >= 1000)
    assert quality_rules.judge(nothing).count() == 0


def test_small_sources_are_measured_by_their_language(spark):
    """Made-up junk: alone in its source, and as most of what small sources hold."""
    rng = random.Random(6)
    clean = [prose(rng, "en", 90) for _ in range(61)]
    junk = ["### ".join(prose(rng, "en", 90).split()) for _ in range(10)]
    texts = [(t, "large") for t in clean[:60]] + [(junk[0], "one")] + [(t, "few") for t in junk[1:]] + [(clean[60], "new")]
    rows = spark.createDataFrame([(i, t, "en", source) for i, (t, source) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge(rows, least_group=20).where("kept").collect()}
    assert kept == {*range(60), 70}
    # A small language is measured by all documents.
    other = rows.withColumn("lang", F.when(F.col("doc_id") < 60, "en").otherwise("xx"))
    assert {r.doc_id for r in quality_rules.judge(other, least_group=20).where("kept").collect()} == kept


def groups(fingerprint, distance):
    """Least id of each connected group, by comparing all pairs."""
    first = {i: i for i in fingerprint}
    changed = True
    while changed:
        changed = False
        for a in fingerprint:
            for b in fingerprint:
                if first[a] < first[b] and (fingerprint[a] ^ fingerprint[b]).bit_count() <= distance:
                    first[b], changed = first[a], True
    return first


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    found = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for i, text in texts_of(docs).items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert found[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r.doc_id: r.component_id for r in rows} == groups(found, 2)
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("paired", [2048, 4])
def test_links_connect_dense_clusters(spark, monkeypatch, paired):
    """Fingerprints around a few centres, searched in pairs and by finer keys."""
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)) for c in centres for _ in range(25)}
    signed = {v: simhash._signed(v) for v in values}
    distinct = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    joined = {r.node: r.component for r in components.components(simhash.links(distinct)).collect()}
    expected = groups({v: v for v in values}, 2)
    by_found, by_expected = collections.defaultdict(set), collections.defaultdict(set)
    for v in values:
        by_found[joined.get(signed[v], signed[v])].add(v)
        by_expected[expected[v]].add(v)
    assert sorted(map(sorted, by_found.values())) == sorted(map(sorted, by_expected.values()))


def test_rules_tell_junk_from_prose(spark, docs, nothing):
    junk = docs.where("doc_id < 60").withColumns({"doc_id": F.col("doc_id") + 500, "text": F.upper("text")})
    every = docs.where("doc_id < 80").unionByName(junk)
    labels = every.select("doc_id", (F.col("doc_id") < 500).cast("int").alias("label"))
    scored = rule_ensemble.score_quality(every, labels, F.col("doc_id") % 3 != 1).collect()
    held_out = [r for r in scored if r.doc_id % 3 == 1]
    assert all(r.predicted == (r.doc_id < 500) for r in held_out) and all(0 <= r.score <= 1 for r in scored)
    unlabelled = rule_ensemble.score_quality(docs, labels.where("false"), F.lit(True))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_word_scores_match_counts_and_network_learns(docs):
    rows = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*t.encode().lower().split(), b" "] for i, t in texts_of(docs).items()}
    counts = collections.Counter(w for i, found in tokens.items() if i % 5 != 1 for w in found)
    total, distinct = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in found)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert rows[i].score < 0


def test_words_of_many_texts_are_split_at_once():
    texts = pa.array([None, "", " \t\n", "a  B\x0bÀ\x85 c\x1c ", "x"])
    words, text = language_model._words(texts)
    assert words.to_pylist() == [w.encode() for w in ("a", "b", "À\x85", "c\x1c", "x")] and text.tolist() == [3, 3, 3, 3, 4]


def test_network_gradient_and_state():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 40, n).astype(np.int16) for n in (5, 70, 1)]
    weights = gated_network.initial(np.ones(gated_network.WORDS))
    together = gated_network.log_likelihood(weights, texts)
    assert np.allclose(together, [gated_network.log_likelihood(weights, [t])[0] for t in texts], rtol=1e-4)
    # A repeating text becomes likely once it was learned.
    lesson = [np.tile(np.arange(8, dtype=np.int16), 4000)]
    learned = gated_network.train(weights, lesson, rate=0.02)
    assert gated_network.log_likelihood(learned, lesson)[0] > 0.5 * gated_network.log_likelihood(weights, lesson)[0]


def test_shards_are_even_and_keep_equal_texts(docs, nothing):
    rows = sharding.assign_shards(docs, 5).collect()
    texts = texts_of(docs)
    slots, shard_of = collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode()) + sharding.OVERHEAD
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert sharding.assign_shards(nothing).count() == 0


def test_differencing_balances_and_keeps_every_load():
    rng = np.random.default_rng(1)
    loads = np.zeros((400, 7), np.int64)
    loads[:, 0] = rng.integers(1, 10_000, 400)
    places = sharding.difference(loads)
    assert all(sorted(p) == list(range(7)) for p in places)
    totals = np.bincount(places[:, 0], loads[:, 0], 7)
    assert totals.sum() == loads.sum() and totals.max() - totals.min() < 100


def test_fingerprints_hold_up_to_edits(docs, nothing):
    rows = {r.doc_id: r for r in fingerprints.edit_resistance(docs).collect()}
    texts = texts_of(docs)
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[after][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(texts[i])
    prose_rows = [r for r in rows.values() if r.doc_id < 79]
    assert all(r.near_edited > 0.1 and r.near_edited > r.near_next for r in prose_rows)
    assert rows[0].fingerprint == rows[87].fingerprint == rows[88].fingerprint
    assert fingerprints.edit_resistance(nothing).count() == 0


def test_fingerprints_without_white_space_survive_a_shift(spark):
    """Made-up runs of characters, with one put in near the start and a passage shared at another place."""
    rng = random.Random(8)
    for letters in ("".join(map(chr, range(0x4e00, 0x5200))), "0123456789abcdef"):
        text, other = ("".join(rng.choices(letters, k=3000)) for _ in range(2))
        pairs = [(text, text[:5] + "x" + text[5:]), (text, other[:1007] + text), (text, other)]
        rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
        alike = fingerprints.likeness(*(fingerprints.sketch(fingerprints.anchors(F.col(c))) for c in "ab"))
        shifted, shared, different = (r[0] for r in rows.orderBy("i").select(alike).collect())
        assert shifted > 0.9 and shared > 0.5 and different < 0.05


def test_byte_bpe_matches_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                mergeable_ranks={t.encode("latin-1"): r for t, r in ranks.items()})
    coded = docs.select("doc_id", byte_bpe.encode(F.col("text")).alias("ids"))
    texts = texts_of(docs)
    for r in coded.withColumn("decoded", byte_bpe.decode(F.col("ids"))).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()
    rng, bpe = random.Random(1), byte_bpe.ByteBpe(ranks)
    for _ in range(3000):
        text = "".join(rng.choices("ab cdeé\n\t  'sß中😀1²_- \x1c\x85the in", k=rng.randint(0, 14)))
        assert np.frombuffer(bpe.encode(text), np.int32).tolist() == library.encode_ordinary(text)


def test_formats_of_personal_data():
    """Made-up addresses and numbers."""
    text = "a@b.c x@y, é.u@h-1.org.z 1.2.3.4.5.6.7.256 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 +12 3"
    found = [(kind, text[start:end]) for kind, start, end in personal_data.formatted(text)]
    assert found == [("email", "a@b.c"), ("email", ".u@h-1.org.z"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]


def test_context_reveals_unseen_identifiers(spark, docs, nothing):
    """Made-up people: an address that no format covers stands where others do."""
    texts = [f"please write to user{i}@mail.example today" for i in range(12)] + ["please write to user77.mail.example today", "version 2.0 is out"]
    people = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.seed, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(people).collect()}
    assert found[0] == [("email", True, "user0@mail.example")]
    assert found[12] == [("email", False, "user77.mail.example")] and found[13] == []
    assert personal_data.find_personal_data(docs).count() == docs.count()


def test_found_identifiers_reveal_further_ones(spark):
    """Made-up accounts in a chain: each context shares identifiers only with the one before it."""
    rows = [("email", f"s{i}", ["p0"]) for i in range(30)]
    for hop in range(3):
        rows += [(None, f"c{hop}-{i}", [f"p{hop}", f"p{hop + 1}"]) for i in range(5)]
    rows += [(None, f"other{i}", ["q"]) for i in range(9)]
    found = personal_data.trusted_instances(spark.createDataFrame(rows, "kind string, instance string, patterns array<string>"))
    assert {r.instance for r in found.collect()} == {r[1] for r in rows if not r[1].startswith("other")}


def test_identifiers_without_digits_are_found(spark):
    """Made-up people: names stand where addresses do."""
    texts = [f"you can mail me at user{i}@mail.example or call" for i in range(20)]
    texts += ["just mail me at jane.doe@intranet, please", "so mail me at Anna_Example or not", "look at me and the mail"]
    people = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.seed, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(people).collect()}
    assert found[0] == [("email", True, "user0@mail.example")]
    assert [found[i] for i in (20, 21, 22)] == [[("email", False, "jane.doe@intranet")], [("email", False, "Anna_Example")], []]


def test_numbers_that_hide_behind_others_are_found(spark, nothing):
    """Made-up numbers: a format takes in what follows, but their way of writing gives them away."""
    texts = [f"w{i}x +1 (555) 010-99{i:02} v{i}y" for i in range(10, 22)]
    texts += ["b +1 (555) 010-9955 198.51.100.7 c", "b +1 (555) 010-9910 198.51.100.7 c", "b +155 010 9955 1234567890 c", "1 2 3 4 5 6 7 8 9 " * 50]
    people = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.seed, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(people).collect()}
    assert all(found[i] == [("phone", True, texts[i][5:22])] for i in range(12))
    assert found[12] == [("ip", True, "198.51.100.7"), ("phone", False, "+1 (555) 010-9955")]
    assert found[13] == [("ip", True, "198.51.100.7"), ("phone", False, "+1 (555) 010-9910")]
    assert found[14] == [] and found[15] == []
    assert personal_data.find_personal_data(nothing).count() == 0


CONTRACTED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 16 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_formats_agree_with_their_patterns():
    """Made-up texts of signs that formats consist of."""
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "@", ".", "-", " ", "+", "(", "1", "0", "25", "4111 1111 1111 1111", "é", "_", "555 0100"], k=rng.randint(1, 16)))
        wanted = [(kind, *m.span()) for kind, form in CONTRACTED.items() for m in re.finditer(form, text) if _passes(kind, m[0])]
        assert personal_data.formatted(text) == wanted, repr(text)


def test_personal_data_in_very_long_texts(spark):
    """Made-up texts that make patterns try again and again."""
    texts = ["x" * 300_000, "a@" * 100_000, "0" * 6_000 + ".1.1.1", "." * 100_000, "1 " * 50_000, "'a" * 50_000]
    texts += [f"mail {i} at user{i}@mail.example" for i in range(9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(rows).collect()}
    assert [found[i] for i in range(8)] == [0, 0, 1, 0, 0, 0, 1, 1] and time.monotonic() - start < 120


def test_common_contexts_of_seeds_reveal_nothing(spark):
    """Made-up texts: two addresses stand where dozens of other words stand, too."""
    texts = [f"go to word{i} now" for i in range(60)] + ["go to a@mail.example now", "go to b@mail.example now"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sum(len(r.spans) for r in personal_data.find_personal_data(rows).collect()) == 2


def test_slots_are_found_without_looking_every_word_up_by_itself(monkeypatch):
    marks = np.zeros(1 << 18, np.uint32)
    for value in ("_ is", "account is _"):
        marks[zlib.crc32(value.encode()) % len(marks)] = 4
    calls, real = [], personal_data._Slots._known
    monkeypatch.setattr(personal_data._Slots, "_known", lambda slots, value: calls.append(value) or real(slots, value))
    text = " ".join([*(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)), "my account is ab12x today"])  # made up for the test
    found = personal_data._Slots(marks)(text)
    assert [f["instance"] for f in found] == ["ab12x"] and len(calls) < 10


def test_words_outside_marked_patterns_are_no_candidates_however_many_are_marked(spark):
    """Made-up patterns and texts, with one marked word before all others."""
    word = "translate(cast({} as string), '0123456789', 'abcdefghij')"
    strong = spark.range(60_000).selectExpr(f"concat('id ', {word.format('id')}, ' _') pattern", "2L known")
    slots = personal_data._slots(strong, spark.createDataFrame([], "instance string"), by_name=False)
    letters = str.maketrans("0123456789", "abcdefghij")
    text = " ".join(f"{i} other{i}".translate(letters) for i in range(5_000))
    assert slots(text) == []
    assert [f["instance"] for f in slots(f"{text} id bcd ab12x {text}")] == ["ab12x"]


def test_a_large_vocabulary_is_tokenised_once(monkeypatch):
    """Made-up words, all of which come back in a second text."""
    encode = packing._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    text = " ".join("".join(letters) for letters in itertools.islice(itertools.product("aeioklmnrst", repeat=6), 250_000))
    once = encode(text)
    monkeypatch.setattr(encode, "_tokenizer", None)
    monkeypatch.setattr(encode, "_model", None)
    assert encode(text) == once


def test_packing_of_many_tiny_pieces_ends(spark):
    pieces = spark.range(300).selectExpr("id doc_id", "0 piece", "1L length")
    packed = packing.pack(pieces, length=4096, block=100).collect()
    assert len({r.sequence_id for r in packed}) == 1 and sorted(r.offset for r in packed) == list(range(300))


def test_packing_goes_on_until_it_saves_no_more_sequences():
    rng = random.Random(1)
    pairs = [(rng.randint(1100, 1500), rng.randint(1100, 1500)) for _ in range(300)]
    sizes = [size for a, b in pairs for size in (a, b, 4096 - a - b)]  # 300 full sequences; best fit needs over 320
    found = packing.evolve(sizes, 4096, 1, [])
    fill = [sum(size for size, at in zip(sizes, found, strict=True) if at == number) for number in set(found)]
    assert max(fill) <= 4096 and sum(fill) == sum(sizes) and len(fill) <= 310


def test_packing_encodes_unusual_words_as_the_tokenizer_does(spark):
    texts = ["a\x7fb x\u0558y, 1,2.3: it's 's", "中文。字, ﬁ. ΑΣ, ①. हिन्दी, ?! Straße."]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for p in packing.token_pieces(rows).collect():
        expected = [*encoder.encode(texts[p.doc_id], add_special_tokens=False).ids, packing.SEPARATOR]
        assert list(memoryview(bytes(p.ids)).cast("I")) == expected


def test_encoding_a_long_run_of_letters_takes_linear_time():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)))
    text = "".join(random.Random(1).choices("abcdefgh", k=400_000))
    start = time.monotonic()
    bpe.encode(text)
    assert time.monotonic() - start < 20  # quadratic time would be minutes
