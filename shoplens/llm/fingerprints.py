"""Document fingerprints from closed syncmers.

A text is read as a run of words.  Where white space is missing, as in Chinese
or encoded data, every character begins a word that overlaps the next.  Of all windows of
``WINDOW`` words, those are anchors whose least inner pair of words lies at
their start or end.  That depends on nothing outside the window, so an edit
only moves the anchors it touches and two texts choose the same windows in
every passage they share.  A fingerprint keeps the least hashes among a
text's anchors, which is enough to estimate how much two texts share.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import let

WINDOW, INNER = 4, 2
#: Hashes in a fingerprint.
SKETCH = 64
#: A longer run without white space is read as overlapping words of this many characters.
CHUNK = 16
#: Finds whole words up to that length, and in longer runs each character; the group holds the word that begins there.
_WORDS = rf"(?=([^\x20\x09-\x0D]{{1,{CHUNK}}}))(?:(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{{1,{CHUNK}}}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D])"
#: Documents are dealt out by blocks of this many ids, to find each one's neighbour.
IDS = 256


def anchors(text: Column) -> Column:
    """Closed syncmers of a text in order: array of (position in words, hash).

    A text shorter than a window is one anchor; null, empty and blank texts have none.
    """
    last = WINDOW - INNER

    def chosen(inner: Column) -> Column:
        def window(i: Column) -> Column:
            edges = F.least(F.get(inner, i), F.get(inner, i + last))
            middle = F.least(*[F.get(inner, i + k) for k in range(last + 1)])
            content = F.xxhash64(*[F.get(inner, i + k) for k in range(0, last + 1, INNER)], F.get(inner, i + last))
            return F.when(edges == middle, F.struct(i.alias("position"), content.alias("hash")))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(inner) - last - 1), window), lambda a: a.isNotNull())

    def of_words(w: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(0), F.size(w) - INNER),
                            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(INNER)]))
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(F.array_join(w, " ")).alias("hash")))
        return (F.when(F.size(w) >= WINDOW, let(inner, chosen))
                .when(F.size(w) > 0, whole).otherwise(F.slice(whole, 1, 0)))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORDS), F.lit(1)), of_words)


def sketch(found: Column) -> Column:
    """The least 32-bit hashes among anchors: mergeable, and equal for equal texts."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(found, lambda a: F.shiftright(a["hash"], 32).cast("int")))), 1, SKETCH)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two sketches' texts have in common, 0 to 1; two empty ones are alike."""
    def shared(least: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(a, b), least)) / F.size(least)

    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(let(least, shared))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal digits, eight per hash."""
    unsigned = F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0"))
    return F.array_join(unsigned, "")


def _next_lower(numbers: DataFrame, levels: int = 2) -> DataFrame:
    """For distinct numbers ``n`` the next lower one, and the highest for the lowest: n, lower.

    Each level looks inside blocks of numbers; only one number per block is left to the level above.
    """
    if levels == 0:
        order = Window.orderBy(F.desc("n"))
        everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return numbers.select("n", F.coalesce(F.lead("n").over(order), F.max("n").over(everything)).alias("lower"))
    blocks = numbers.withColumn("block", F.floor(F.col("n") / 1024))
    heads = blocks.groupBy("block").agg(F.max("n").alias("head"))
    below = _next_lower(heads.select(F.col("block").alias("n")), levels - 1)
    over = below.join(heads, below["lower"] == heads["block"]).select(F.col("n").alias("block"), "head")
    inside = F.lead("n").over(Window.partitionBy("block").orderBy(F.desc("n")))
    return (blocks.withColumn("inside", inside).join(over, "block")
            .select("n", F.coalesce("inside", "head").alias("lower")))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next``: the row with the next lower doc_id, or the first row for the last.

    Texts are shuffled once, by blocks of ids, and only the first row of each block again.
    """
    columns = docs.columns
    blocks = docs.withColumn("_block", F.floor(F.col("doc_id") / IDS)).withColumn("_row", F.struct(*columns))
    order = Window.partitionBy("_block").orderBy(F.desc("doc_id"))
    rows = blocks.select("_block", "_row", F.lead("_row").over(order).alias("_next"), F.row_number().over(order).alias("_n"))
    heads = rows.where(F.col("_n") == 1).select(F.col("_block").alias("_lower"), F.col("_row").alias("_head"))
    numbers = docs.select(F.floor(F.col("doc_id") / IDS).alias("n")).distinct()
    over = _next_lower(numbers).join(heads, F.col("lower") == F.col("_lower")).select(F.col("n").alias("_block"), "_head")
    return rows.join(over, "_block").select("_row.*", F.coalesce("_next", "_head").alias("next"))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text with its second half taken from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Null texts count as empty, rows without a
    doc_id are left out, and other columns are dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = (docs.where(F.col("doc_id").isNotNull())
           .select(F.col("doc_id").cast("long"), text.alias("text"), sketch(anchors(text)).alias("sketch")))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next.text"), F.lit(1), half))
    both = (with_next(own)
            .select("doc_id", n_chars.cast("long").alias("n_chars"), "sketch",
                    F.col("next.sketch").alias("next_sketch"), edited.alias("edited"))
            .select("*", F.sha2("edited", 256).alias("edited_sha256"), sketch(anchors(F.col("edited"))).alias("edited_sketch")))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
