"""Personal data: fixed formats, and identifiers that only their context gives away.

Formats (e-mail and IP addresses, card and phone numbers) are found in every
text and serve as seeds.  The words around a seed are lexical patterns, and so
is the way a card or phone number is written.  A pattern with several known
identifiers is marked, and the texts are searched for other words that stand in
it; numbers that a format missed because another number follows or precedes
them are candidates from the start.  Patterns and instances form a bipartite
graph: a pattern is as trustworthy as the instances it surrounds, a candidate as
its patterns.  Spark scores both sides in turn.  Candidates that end up trusted
are known from then on and mark further patterns, until nothing new is marked.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import store

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring after which trusted candidates count as known; they are repeated until nothing new is found.
ROUNDS = 3
#: Distinct instances that a pattern needs, and the score from which patterns and candidates are trusted.
SUPPORT = 5
TRUSTED = 0.8

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number's match can only begin where digits begin, which the look-behind says at once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\s\"'()<>,;=]+")
_SIGN = re.compile(r"[\"'()<>,;=](?=[^\s\"'()<>,;=])")  # with a word right after it
_ENDS = ".:!?"
_CLOSING = _ENDS + "\"'()<>,;="
_DIGITS = re.compile("[0-9]+")
#: What marks begin with that stand for the word before a slot, and for an identifier sought by name.
_LEADING, _NAMED = "_ ", "= "
#: Marks are kept in a table of at least eight places for each, within these bounds.  Whole hashes tell
#: them from other values that share their places, so that the words to examine grow no faster than the texts.
_LEAST_MARKS, _MOST_MARKS = 1 << 18, 1 << 22
#: A pattern can only be trusted if this many of its instances are.
_KNOWN = math.ceil(SUPPORT * TRUSTED / 2)
_AROUND = 60
#: One text in this many is searched first, to find patterns that are too common.
_PART = 16
#: Texts that a task examines at once.
_SLICE = 200

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _is_byte(number: str) -> bool:
    return len(number) < 4 and int(number or "0") < 256


def _is_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _matches(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed formats by kind and start, and the card and phone matches that fail their check."""
    found, failed = list(_emails(text)), []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p.lstrip("0")) for p in m[0].split("."))]
    for kind, form, valid in (("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        for m in form.finditer(text):
            (found if valid(m[0]) else failed).append((kind, *m.span()))
    return found, failed


def formatted(text: str) -> list[Span]:
    """Spans of the fixed formats (kind, start, end) in code points, by kind and start."""
    return _matches(text)[0]


def _hidden(text: str, failed: list[Span]) -> Iterator[tuple[int, int]]:
    """Parts of failed matches that pass the check by themselves, such as a phone number with another number after it."""
    for kind, start, end in failed:
        valid = _is_card if kind == "card" else _is_phone
        groups = [m.span() for m in _DIGITS.finditer(text, start, end)]
        if len(groups) == 1:
            continue
        if kind == "phone":  # begins with its plus sign
            yield from ((start, to) for _, to in groups[:15] if valid(text[start:to]))
        else:
            yield from ((at, to) for i, (at, _) in enumerate(groups) for _, to in groups[i:i + 19]
                        if 16 <= to - at < 38 and valid(text[at:to]))


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Words next to a span, with digits levelled: the two before it, and one on each side."""
    before = re.sub("[0-9]+", "0", text[max(0, start - _AROUND):start].lower()).split()[-2:]
    after = re.sub("[0-9]+", "0", text[end:end + _AROUND].lower()).split()[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return [*found, f"{before[-1]} _ {after[0]}"] if before and after else found


def _seeds(text: str) -> list[dict]:
    """Seeds, and numbers hidden in failed matches as candidates without a kind, each with its patterns."""
    seeds, failed = _matches(text)
    hidden = set(_hidden(text, failed)) if failed else set()
    found = []
    for kind, start, end in [*seeds, *((None, *span) for span in sorted(hidden - {span[1:] for span in seeds}))]:
        value, patterns = text[start:end], _patterns(text, start, end)
        if kind in ("card", "phone") or (start, end) in hidden:
            patterns.append(_DIGITS.sub(lambda m: "0" * len(m[0]), value))
        found.append({"kind": kind, "start": start, "end": end, "instance": value.lower(), "patterns": patterns})
    return found


class _Slots:
    """Finds words that stand in a marked pattern, or are marked themselves, as candidates; one for each task.

    Marks say how many known identifiers a pattern has.  If a task meets so
    many other words in it that the known ones are too small a share, the
    pattern can't be trusted, and the task stops listing its words.
    ``hashes``, in ascending order, are those of all that is marked; without
    them, whatever shares a mark's place counts as marked.
    """

    def __init__(self, marks: np.ndarray, named: bool = True, hashes: np.ndarray | None = None):
        # The fillers met in each open pattern, and the patterns that are closed.
        self._marks, self._named, self._met, self._closed = marks, named, {}, set()
        self._hashes = hashes

    def _are_marked(self, hashes: np.ndarray) -> np.ndarray:
        """Whether hashes that fall on marked places are marked themselves."""
        if self._hashes is None or not len(hashes):
            return np.ones(len(hashes), bool)
        return self._hashes[np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)] == hashes

    def _known(self, value: str) -> int:
        found = zlib.crc32(value.encode("utf-8", "replace"))
        known = int(self._marks[found % len(self._marks)])
        return known if known and self._are_marked(np.array([found], np.uint32))[0] else 0

    def _marked(self, words: list[str], kind: str) -> np.ndarray:
        """Places of the words that are marked as of this kind."""
        start = zlib.crc32(kind.encode())
        hashes = np.fromiter(map(zlib.crc32, map(str.encode, words), repeat(start)), np.uint32, len(words))
        places = np.flatnonzero(self._marks[hashes % len(self._marks)])
        return places[self._are_marked(hashes[places])]

    def _open(self, pattern: str, value: str) -> bool:
        known = pattern not in self._closed and self._known(pattern)
        if not known:
            return False
        met = self._met.setdefault(pattern, set())
        met.add(zlib.crc32(value.encode("utf-8", "replace")))
        if len(met) > known * (1 + 2 / TRUSTED):  # parts of known identifiers may be among them
            self._closed.add(pattern)
            del self._met[pattern]
        return True

    def _in_open_patterns(self, words: list[str], levelled: list[str]) -> set[int]:
        """Places of the words that could stand in an open pattern."""
        places = [i for i in (self._marked(levelled, _LEADING) + 1).tolist() if i < len(words)]
        around, both, found = ["", "", *levelled, ""], [], set()
        for i in places:
            second, first, after = around[i], around[i + 1], around[i + 3]
            if len(second) + len(first) > _AROUND // 2 or len(after) > _AROUND // 2:
                found.add(i)  # patterns cut long words
            if not words[i][-1].isalnum():  # to patterns, a full stop or bracket after a word is a word of its own
                after = words[i][len(words[i].rstrip(_CLOSING)):] or after
            both += (f"{second} {first} _", f"{first} _ {after}")
        found.update(places[k // 2] for k in self._marked(both, "").tolist() if both[k] not in self._closed)
        return found

    def _places(self, text: str, words: list[str]) -> list[int]:
        """Places of the words that may be candidates, or hold one."""
        lower = text.lower()
        found = self._in_open_patterns(words, _DIGITS.sub("0", lower).split())
        if self._named:
            found.update(self._marked([w.rstrip(_ENDS) for w in lower.split()], _NAMED).tolist())
        if _SIGN.search(text):
            found.update(i for i, w in enumerate(words) if not w.isalnum() and _SIGN.search(w))
        return sorted(found)

    def __call__(self, text: str) -> list[dict]:
        words, found = text.split(), []
        rest, before = text.lstrip(), 0
        for i in self._places(text, words):
            rest, before = rest.split(None, i - before)[-1], i
            start = len(text) - len(rest)
            for part in _WORD.finditer(text, start, start + len(words[i])):
                value = part[0].rstrip(_ENDS)
                at, instance = (part.start(), part.start() + len(value)), value.lower()
                patterns = _patterns(text, *at) if any(map(str.isalnum, value)) else []
                if patterns and not (self._named and self._known(_NAMED + instance)):
                    patterns = [p for p in patterns if self._open(p, instance)]
                if patterns:
                    found.append({"kind": None, "start": at[0], "end": at[1], "instance": instance, "patterns": patterns})
        return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()),
                             ("patterns", pa.list_(pa.string()))]))
_FOUND = "doc_id long, hash long, found array<struct<kind: string, start: int, end: int, instance: string, patterns: array<string>>>"


def _search(batches: Iterator[pa.RecordBatch], look: Callable[[str], list[dict]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(at, _SLICE) for at in range(0, batch.num_rows, _SLICE)):
            found = pa.array([look(t.as_py() or "") for t in rows["text"]], _SPANS)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["hash"], found], ["doc_id", "hash", "found"])


def _strong_patterns(each: DataFrame, trusted: DataFrame) -> DataFrame:
    """Patterns that enough known identifiers share, and how many they are."""
    edges = each.select(F.explode("patterns").alias("pattern"), "instance").where(F.col("pattern").contains("_")).distinct()
    return edges.join(trusted, "instance").groupBy("pattern").agg(F.count(F.lit(1)).alias("known")).where(F.col("known") >= _KNOWN)


def _slots(strong: DataFrame, named: DataFrame, by_name: bool) -> _Slots:
    """A search for words in strong patterns, and for ``named`` identifiers if ``by_name``.

    Its marks are a hashed table of bounded size: known identifiers of each
    pattern, and 1 for words before slots and for names.
    """
    parts = F.split("pattern", " ")
    leading = F.concat(F.lit(_LEADING), F.when(parts[1] == "_", parts[0]).otherwise(parts[1]))
    one = F.lit(1).cast("long").alias("known")
    values = store(strong.select(F.col("pattern").alias("value"), "known").unionByName(strong.select(leading.alias("value"), one).distinct())
                   .unionByName(named.select(F.concat(F.lit(_NAMED), "instance").alias("value"), one)), "personal-marks")
    size = min(max(1 << (8 * values.count()).bit_length(), _LEAST_MARKS), _MOST_MARKS)
    marked = values.groupBy(F.crc32(F.col("value").cast("binary")).alias("hash")).agg(F.max("known").alias("known"))
    table, hashes = np.zeros(size, np.uint32), array("I")
    for r in marked.toLocalIterator():
        table[r["hash"] % size] = max(table[r["hash"] % size], r["known"])
        if len(hashes) <= _MOST_MARKS:
            hashes.append(r["hash"])
    return _Slots(table, by_name, np.sort(np.array(hashes, np.uint32)) if len(hashes) <= _MOST_MARKS else None)


def _closed(each: DataFrame, strong: DataFrame) -> DataFrame:
    """Strong patterns in which known identifiers are too small a share of all instances."""
    edges = each.select("instance", F.explode("patterns").alias("pattern")).join(strong, "pattern")
    return (edges.groupBy("pattern", "known").agg(F.countDistinct("instance").alias("n"))
            .where(F.col("known") < F.col("n") * TRUSTED / 2).select("pattern"))


def _in_slots(texts: DataFrame, examined: DataFrame, slots: _Slots) -> DataFrame:
    """Words in marked patterns, unless they belong to seeds."""
    searched = texts.mapInArrow(partial(_search, look=slots), _FOUND).where(F.size("found") > 0)
    both = searched.withColumnRenamed("found", "words").dropDuplicates(["doc_id", "hash"]).join(examined, ["doc_id", "hash"])
    free = F.filter("words", lambda w: ~F.exists("found", lambda f: (
        (f["kind"].isNotNull() & (f["start"] < w["end"]) & (f["end"] > w["start"])) | ((f["start"] == w["start"]) & (f["end"] == w["end"])))))
    return both.select("doc_id", F.explode(free).alias("f")).select("doc_id", "f.*")


def _judged(each: DataFrame, strong: DataFrame) -> DataFrame:
    """Instances with those strong patterns of theirs in which known identifiers are a large enough share."""
    edges = each.select("kind", "instance", F.explode("patterns").alias("pattern")).distinct().join(strong, "pattern")
    return edges.join(_closed(each, strong), "pattern", "left_anti").select("kind", "instance", F.array("pattern").alias("patterns"))


def trusted_instances(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of patterns and instances: instance and kind of those that are trusted, seeds included.

    ``found`` has kind (null for candidates), instance and patterns.  Every
    distinct instance counts once, however many texts repeat it.  What is
    found makes further patterns trusted, until no more follows.
    """
    edges = store(found.select(F.explode("patterns").alias("pattern"), "instance", "kind").distinct(), "pattern-edges")
    seeds = edges.where(F.col("kind").isNotNull())
    # A pattern without a seed can become trusted by what others find.
    useful = edges.groupBy("pattern").agg(F.countDistinct("instance").alias("n")).where(F.col("n") >= SUPPORT)
    graph = store(edges.join(useful, "pattern"), "pattern-graph")
    known = seeds.select("instance", "kind", F.lit(1.0).alias("trust")).distinct()
    candidates = graph.where(F.col("kind").isNull()).drop("kind")
    while True:
        open_candidates = store(candidates.join(known.select("instance").distinct(), "instance", "left_anti"), "pattern-candidates")
        if open_candidates.isEmpty():
            return known.groupBy("instance").agg(F.max("kind").alias("kind"))
        found_now = known.limit(0)
        for _ in range(rounds):
            patterns = (graph.drop("kind").distinct().join(known.unionByName(found_now), "instance").groupBy("pattern", "kind", "n")
                        .agg((F.sum("trust") / F.col("n")).alias("trust")).where(F.col("trust") >= TRUSTED / 2))
            judged = (open_candidates.join(patterns.select("pattern", "kind", "trust"), "pattern")
                      .groupBy("instance", "kind").agg((1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))).alias("trust")))
            found_now = store(judged, "pattern-scores")
            if found_now.isEmpty():
                break
        best = found_now.groupBy("instance").agg(F.max(F.struct("trust", "kind")).alias("best")).where(F.col("best.trust") >= TRUSTED)
        new = store(best.select("instance", "best.kind", F.lit(1.0).alias("trust")), "pattern-found")
        if new.isEmpty():
            return known.groupBy("instance").agg(F.max("kind").alias("kind"))
        known = known.unionByName(new)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id and spans, an array of (kind, start, end, seed).

    ``seed`` says whether a fixed format found the span or its context.
    Positions are code points, the end exclusive; spans are ordered by kind
    and start.  Null and empty texts have none.  Rows without a doc_id are
    left out; of rows that share one, only one comes back.
    """
    text = F.col("text").cast("string")
    # Of rows that share an id, the hash tells which one was taken.
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("hash"), text.alias("text"))
    examined = store(texts.mapInArrow(partial(_search, look=_seeds), _FOUND).dropDuplicates(["doc_id"]), "personal-data")
    formats = examined.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
    each, before = formats, -1
    trusted = store(trusted_instances(each.select("kind", "instance", "patterns")), "personal-trusted")
    while (now := trusted.count()) > before:  # every pass over the texts finds more, or is the last
        before, strong = now, store(_strong_patterns(each, trusted), "personal-patterns")
        # The formats show every place of the numbers they gave, hidden ones included; other identifiers are searched for.
        named = store(trusted.join(formats.select("instance"), "instance", "left_anti"), "personal-named")
        no_names = named.isEmpty()
        if strong.isEmpty() and no_names:
            break
        # What is too common in a part of the texts is so in all of them: such patterns needn't be looked for everywhere.
        part = _in_slots(texts.where(F.pmod("hash", F.lit(_PART)) == 0), examined, _slots(strong, named.limit(0), by_name=False))
        strong = store(strong.join(_closed(part, strong), "pattern", "left_anti"), "personal-patterns")
        if strong.isEmpty() and no_names:
            break
        each = formats.unionByName(store(_in_slots(texts, examined, _slots(strong, named, by_name=not no_names)), "personal-words"))
        found = trusted_instances(_judged(each, strong)).join(trusted.select("instance"), "instance", "left_anti")
        trusted = store(trusted.unionByName(found), "personal-trusted")
    context = (each.where(F.col("kind").isNull()).drop("kind").join(trusted, "instance").groupBy("doc_id")
               .agg(F.collect_list(F.struct("kind", "start", "end", F.lit(False).alias("seed"))).alias("context")))
    seeds = F.transform(F.filter("found", lambda f: f["kind"].isNotNull()),
                        lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"), F.lit(True).alias("seed")))
    place = F.array(*map(F.lit, KINDS))
    every = F.concat(seeds, F.coalesce("context", F.slice(seeds, 1, 0)))
    ordered = F.array_sort(F.transform(every, lambda s: F.struct(F.array_position(place, s["kind"]).alias("at"), s["start"], s["end"], s.alias("s"))))
    return examined.join(context, "doc_id", "left").select("doc_id", F.transform(ordered, lambda o: o["s"]).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Spans that overlap are replaced together, by the kind of the longest.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            merged: list[tuple[int, int, int, str]] = []  # start, end, length of the longest span and its kind
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans or () if text):
                if merged and start < merged[-1][1]:
                    first, last, longest, named = merged.pop()
                    merged.append((first, max(last, end), *((end - start, kind) if end - start > longest else (longest, named))))
                else:
                    merged.append((start, end, end - start, kind))
            parts, done = [], 0
            for start, end, _, kind in merged:
                parts += [text[done:start], f"<{kind}>"]
                done = end
            out.append(text if text is None else "".join([*parts, text[done:]]))
        return pa.array(out, pa.string())

    return mask(text, spans)
