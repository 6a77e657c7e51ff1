"""Jobs over a corpus folder: each reads whole tables and returns one row per document or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    byte_bpe,
    fingerprints,
    language_id,
    language_model,
    packing,
    personal_data,
    quality_rules,
    rule_ensemble,
    sharding,
    simhash,
    token_counts,
    vector_codes,
    whitening,
)
from shoplens.llm.text import remainder


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, tables)
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.packed_documents(_documents(spark, tables))


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(_documents(spark, tables))


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_documents(spark, tables))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = rule_ensemble.score_quality(_documents(spark, tables), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log-likelihood of every document under a language model learned from four fifths of them."""
    held_out = remainder(F.col("doc_id"), 5) == 1
    scored = language_model.score(_documents(spark, tables), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, the shards near equal in bytes."""
    placed = sharding.assign_shards(_documents(spark, tables))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and how it holds up when half the text is replaced."""
    return fingerprints.edit_resistance(_documents(spark, tables))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ids = _documents(spark, tables).select("doc_id", byte_bpe.encode(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decode(F.col("ids"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts per fixed format, their digest and all spans."""
    found = personal_data.find_personal_data(_documents(spark, tables))
    seeds = F.filter("spans", lambda s: s["seed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(seeds), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


#: Tokens that a text may have before it is marked as too long.
TOKEN_LIMIT = 512


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, whether they are over the limit, and how many characters stay within it."""
    text = F.coalesce("text", F.lit(""))
    counted = _documents(spark, tables).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                               token_counts.measure(text, TOKEN_LIMIT).alias("m"))
    return counted.select("doc_id", "n_bytes", "m.n_tokens", (F.col("m.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "m.fitting_chars")


def _embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/embeddings.parquet")


def compress_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Code of every embedding, and the error it leaves by vector and by label."""
    coded, codebooks = vector_codes.compress(_embeddings(spark, tables))
    return vector_codes.with_label_error(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(_embeddings(spark, tables))
