"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Every document gets a vector of transformed text statistics.  For each
language and source the minimum covariance determinant estimator finds the
half of the documents that lie closest together: starting from medians, each
step keeps the half with the least Mahalanobis distances and estimates mean
and covariance from it again.  Documents far from that core are rejected, so a
source full of junk cannot hide it by shifting its own average.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import let, store, words

LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Below this many documents a source takes its language's estimates, a small language those of all documents.
LEAST_GROUP = 200
STEPS = 4
#: Squared distance beyond which a document is rejected: far outside what a normal core would give in five dimensions.
CUTOFF = 80.0
#: The closest half of normal vectors in five dimensions has this share of their variance.
_UNDERSTATED = 0.52

#: Transformed statistics and the least standard deviation to assume for each.
FEATURES = {
    "word_length": 0.08,  # log of the mean word length
    "symbols": 0.03,  # root of symbols per character
    "duplicate_lines": 0.08,  # root of the share of lines that repeat
    "repeated_words": 0.12,  # root of the share of words in repeated windows
    "capitals": 0.08,  # root of upper-case letters per character
}


def _repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(order, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                ((k > 0) & (x["h"] == F.get(s, k - 1)["h"])) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)),
                x["i"])),
            lambda i: i.isNotNull()))
        # Each repeated window adds the words up to the next one's start, three at most.
        return let(F.sort_array(repeated), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                              lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(
            let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))

    return let(found, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every whole text: doc_id, lang, source and one column per count.

    Null and empty texts count nothing.  Other columns are dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"))
    return counted.select("doc_id", "lang", "source", "w.*", "n_symbols", "n_capitals", "l.*")


def _vector(counts: DataFrame) -> list[Column]:
    chars, n_words = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(F.greatest(F.col("word_chars") / n_words, F.lit(1.0))),
            F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
            F.sqrt(F.col("n_repeat_words") / n_words),
            F.sqrt(F.col("n_capitals") / chars)]


def _whitening(estimates: DataFrame) -> DataFrame:
    """From mean and covariance columns to the inverse Cholesky factor, entry by entry."""
    n, least = len(FEATURES), list(FEATURES.values())
    out = estimates
    for i in range(n):  # C = L L'
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") + (F.lit(least[i] ** 2) if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(least[i] ** 2))) if i == j else rest / F.col(f"l{j}_{j}")
            out = out.withColumn(f"l{i}_{j}", value)
    for j in range(n):  # W = L^-1
        for i in range(j, n):
            if i == j:
                value = 1 / F.col(f"l{i}_{i}")
            else:
                value = -sum((F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l{i}_{i}")
            out = out.withColumn(f"w{i}_{j}", value)
    return out.select("group", F.array(*[f"m{i}" for i in range(n)]).alias("mean"),
                      F.array(*[F.array(*[f"w{i}_{j}" for j in range(i + 1)]) for i in range(n)]).alias("white"))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from its group's estimate."""
    total = F.lit(0.0)
    for i in range(len(FEATURES)):
        along = sum((F.col("white")[i][j] * (F.col("x")[j] - F.col("mean")[j]) for j in range(i + 1)), F.lit(0.0))
        total = total + F.pow(along, F.lit(2.0))
    return total


def _estimates(rows: DataFrame, scale: float) -> DataFrame:
    """Mean and covariance of ``x`` per group."""
    n = len(FEATURES)
    x = [F.col("x")[i] for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    return _whitening(rows.groupBy("group").agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(n)],
        *[(F.covar_pop(x[i], x[j]) * scale).alias(f"c{i}_{j}") for i, j in pairs]))


def robust_estimates(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant mean and whitening matrix per ``group`` of vectors ``x``."""
    n = len(FEATURES)
    middle = vectors.groupBy("group").agg(*[F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(n)])
    zero = [F.lit(0.0).alias(f"c{i}_{j}") for i in range(n) for j in range(i + 1)]
    # Stored estimates are small, so that vectors can meet them where they are: the largest group has all of them.
    found = store(_whitening(middle.select("*", *zero)), "quality-estimates")
    for _ in range(steps):
        half = vectors.join(found, "group").groupBy("group").agg(F.percentile_approx(_distance(), 0.5).alias("half"))
        core = store(found.join(half, "group"), "quality-cores")
        found = store(_estimates(vectors.join(core, "group").where(_distance() <= F.col("half")), 1 / _UNDERSTATED),
                      "quality-estimates")
    return found


def judge(docs: DataFrame, cutoff: float = CUTOFF, least_group: int = LEAST_GROUP) -> DataFrame:
    """Apply the rules to every document: its counts, base_failed, distance and kept.

    A document fails the base rules with under 50 words or with over half of
    its words in repeated windows; null and empty texts do.  Otherwise it is
    kept unless its distance passes ``cutoff``.  A null language or source is a
    group like any other.  A source with under ``least_group`` sound documents
    is measured against all of its language, and a language with fewer against
    all documents.  One row comes back for each row of ``docs``.
    """
    counts = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    stored = store(counts.withColumn("x", F.array(*_vector(counts))), "quality-counts")
    sound = stored.where(~F.col("base_failed"))
    sizes = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-")) for c in ("lang", "source"))
    group = (F.when(F.col("n") >= least_group, F.concat_ws("\x00", lang, source))
             .when(F.col("n_lang") >= least_group, lang).otherwise(""))
    groups = (sizes.join(languages, sizes["lang"].eqNullSafe(languages["lang"])).select(sizes["*"], "n_lang")
              .select("lang", "source", group.alias("group")))
    g = groups.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), "group")
    grouped = stored.join(g, stored["lang"].eqNullSafe(g["_l"]) & stored["source"].eqNullSafe(g["_s"]), "left").drop("_l", "_s")
    # A shared estimate comes from every document it stands for, not only from those that are measured by it.
    used = groups.select("group").distinct()
    members = (sizes.select("lang", "source", F.explode(F.array_distinct(F.array(F.concat_ws("\x00", lang, source), lang, F.lit("")))).alias("group"))
               .join(used, "group").groupBy("lang", "source").agg(F.collect_list("group").alias("groups"))
               .select(F.col("lang").alias("_l"), F.col("source").alias("_s"), "groups"))
    vectors = (sound.join(members, sound["lang"].eqNullSafe(members["_l"]) & sound["source"].eqNullSafe(members["_s"]))
               .select(F.explode("groups").alias("group"), "x"))
    found = robust_estimates(store(vectors, "quality-vectors"))
    judged = grouped.join(found, "group", "left").withColumn("distance", _distance())
    return judged.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))
