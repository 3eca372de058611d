"""Find benchmark passages in training documents, also with some words replaced.

Spaced seeds are masks over neighbouring words: only the words under the ones
are hashed.  Equal hashes of a document and a benchmark item line the two up,
and the words around the hit are then compared one by one.  Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize

#: Every run of 8 to 13 words in which a fifth of the words differ still has five
#: equal words under one of these masks.
MASKS = ("11111", "111011", "11010011")
WINDOW = 13
#: Shorter items match nothing.
MIN_WORDS = 5
#: Items of fewer words than this must stand in a document word for word.
MIN_INEXACT = 8
#: Documents are searched in pieces of this many words, so that a hit carries a piece and not the whole document.
PIECE = 128
#: Seeds that are broadcast at once, about 10 MB; larger benchmarks take several passes.
SEEDS_PER_PASS = 200_000


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words: runs of letters, marks and digits, lower-cased."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    similarity: float = 0.8,
) -> DataFrame:
    """The leaks: ``id_col, item_id, equal_words, text_hash``, one row per document and item.

    A document leaks an item when 13 neighbouring words (or the whole item, if
    shorter) stand in both in the same order, and at least ``similarity`` of them
    are equal word for word; the masks find all such passages from 0.8 on.
    ``equal_words`` is the largest count of equal words in such a run.

    Items of 5 to 7 words match only where all their words are equal.  Shorter
    ones can't tell a leak from chance and match nothing.  Null and empty texts match nothing.  Repeated documents or
    items give one row for each pair of ids; null ids are kept as they are.
    """
    items = materialize(
        benchmark.select(F.col(item_col).alias("item_id"), word_hashes(F.col("text")).alias("words"))
        .distinct()
        .where(F.size("words") >= MIN_WORDS)
        .withColumns({"item": F.xxhash64("item_id", "words"), "seeds": F.size("words") * len(MASKS)}),
        "items",
    )
    seeds = items.agg(F.sum("seeds")).first()[0] or 0
    passes = -(-seeds // SEEDS_PER_PASS) or 1
    words = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), word_hashes(F.col(text_col)).alias("doc_words")
    )
    found = [
        _matches(words, items.where(F.pmod("item", F.lit(passes)) == part), similarity) for part in range(passes)
    ]
    leaks = materialize(reduce(DataFrame.union, found), "leaks")
    discard(items)
    return leaks.groupBy(F.col("id").alias(id_col), "item_id", "text_hash").agg(F.max("equal").alias("equal_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with their columns as they are."""
    leaks = benchmark_overlaps(docs, benchmark, id_col, text_col).select(id_col, "text_hash").distinct()
    # Columns are named through their tables, so ``docs`` may have any others.
    same = docs[id_col].eqNullSafe(leaks[id_col]) & (F.xxhash64(docs[text_col]) == leaks["text_hash"])
    return docs.join(leaks, same, "left_anti")


def _seed_keys(words: str, at: Column) -> Column:
    """One hash per mask for the words from ``at`` on; null where the mask runs out of words."""

    def key(number: int, mask: str) -> Column:
        picked = [F.get(words, at + offset) for offset, bit in enumerate(mask) if bit == "1"]
        return F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(number), *picked))

    return F.array(*[key(number, mask) for number, mask in enumerate(MASKS)])


def _starts(words: str) -> Column:
    return F.explode_outer(F.sequence(F.lit(0), F.size(words)))


def _pieces(words: Column) -> Column:
    """A row per piece: ``words`` with those around that a comparison may need, and where the piece starts and ends in them."""
    before = WINDOW - len(MASKS[0])

    def piece(start: Column) -> Column:
        lead = F.least(start, F.lit(before))
        held = F.slice(words, start - lead + 1, lead + PIECE + WINDOW - 1)
        return F.struct(held.alias("words"), lead.alias("first"), (lead + PIECE - 1).alias("last"))

    return F.explode_outer(F.transform(F.sequence(F.lit(0), F.size(words), F.lit(PIECE)), piece))


def _matches(words: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Documents and items whose words around a common seed agree."""
    seeds = (
        items.select("item", "words", _starts("words").alias("item_at"))
        .select("item", "item_at", F.explode(_seed_keys("words", F.col("item_at"))).alias("seed"))
        .where("seed is not null")
    )
    hits = (
        words.select("id", "text_hash", _pieces(F.col("doc_words")).alias("piece"))
        .select("id", "text_hash", F.col("piece.words").alias("doc_words"), F.explode_outer(F.sequence("piece.first", "piece.last")).alias("doc_at"))
        .select("*", F.explode_outer(_seed_keys("doc_words", F.col("doc_at"))).alias("doc_seed"))
        .join(F.broadcast(seeds), F.col("doc_seed") == F.col("seed"))
        .join(F.broadcast(items.select(F.col("item").alias("_item"), "item_id", "words")), F.col("item") == F.col("_item"))
    )
    # Of the runs of words that hold the seed, the one with the most equal words counts.
    shift = F.col("doc_at") - F.col("item_at")
    length = F.least(F.lit(WINDOW), F.size("words"))
    starts = F.sequence(
        F.greatest(F.lit(0), F.col("item_at") + len(MASKS[0]) - WINDOW), F.least(F.size("words") - length, F.col("item_at"))
    )

    def equal_from(start: Column) -> Column:
        same = lambda at: F.coalesce((F.get("doc_words", shift + at) == F.get("words", at)).cast("int"), F.lit(0))
        return F.aggregate(F.sequence(start, start + length - 1), F.lit(0), lambda total, at: total + same(at))

    best = F.max(F.array_max(F.transform(starts, equal_from))).alias("equal")
    least = F.when(F.col("length") < MIN_INEXACT, F.col("length")).otherwise(F.col("length") * similarity)
    return (
        hits.groupBy("id", "text_hash", "item_id", length.alias("length"))
        .agg(best)
        .where(F.col("equal") >= least)
        .select("id", "text_hash", "item_id", "equal")
    )
