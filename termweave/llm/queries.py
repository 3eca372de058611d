"""Ready-made jobs over a folder of text tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    importance_sampling,
    language_id,
    language_model,
    license_notices,
    repeated_passages,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from termweave.llm.common import in_fold

#: Host, path and what happens to the addresses below them.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Phrases that name or reserve rights without granting a license in full.
LICENSE_PHRASES = (
    license_notices.Notice("cc-by", "cc by"),
    license_notices.Notice("gpl", "general public license"),
    license_notices.Notice("reserved", "all rights reserved"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the longest rule that fits its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of what they decode to."""
    vocabulary = byte_bpe.load_vocabulary()
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.train(documents.where(~held_out).join(labels, "doc_id"))
    scores = toxicity.score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty equally large shards that keep the copies of a text together."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=40)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and the items they leak."""
    documents, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return decontamination.benchmark_overlaps(documents, benchmark)


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scores = language_model.score_texts(documents, learned=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    predictions = language_id.predict_languages(documents, language_id.train(documents.where(~held_out)))
    return predictions.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "usual")


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    cut = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the document with the largest id of each stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"), keep="largest")


def license_notices_found(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of each document, and where three common phrases stand."""
    found = license_notices.find_notices(_table(spark, folder, "documents"), (*LICENSE_PHRASES, *license_notices.NOTICES))
    phrases = F.array(*[F.lit(notice.label) for notice in LICENSE_PHRASES])
    base = F.filter("matches", lambda m: F.array_contains(phrases, m["label"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["likeness"])), F.lit(0.0)).alias("score"),
    )


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark."""
    documents, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return importance_sampling.resample(documents, benchmark, percent=25)
