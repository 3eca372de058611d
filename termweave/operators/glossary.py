"""Learn which words translate each other from pairs of translated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize


def translation_pairs(names: DataFrame, source: str, target: str) -> DataFrame:
    """``source, target, times``: word sequences that name one concept in both dialects.

    ``names`` holds ``conceptId``, ``lc`` and ``words``.  Each concept pairs its
    distinct sequences; ``times`` is the number of concepts that give a pair.
    Names without words give none.
    """
    distinct = names.where("size(words) > 0").select("conceptId", "lc", "words").distinct()
    sides = [
        distinct.where(F.col("lc") == lc).select("conceptId", F.col("words").alias(side))
        for lc, side in ((source, "source"), (target, "target"))
    ]
    return sides[0].join(sides[1], "conceptId").groupBy("source", "target").agg(F.count(F.lit(1)).alias("times"))


def word_translations(pairs: DataFrame, rounds: int = 10) -> DataFrame:
    """``source, target, probability``: how likely each target word translates a source word.

    ``pairs`` holds the word arrays ``source`` and ``target``, and ``times``, how
    often the pair counts.  All probabilities start equal.  In every round each
    occurrence of a target word is shared out among the source words of its
    pair in proportion to the current probabilities; what a source word received
    from each target word then gives its new probabilities, which add up to 1.

    The words of a pair meet once, with their counts, in a stored table that all
    rounds read.  It is as large as the result before equal rows are merged.
    """
    counted = "transform(array_distinct({0}), w -> struct(w AS word, size(filter({0}, x -> x = w)) AS n))"
    cells = (
        materialize(pairs.withColumn("pair", F.monotonically_increasing_id()), "pairs")
        .select("pair", "times", "target", F.explode(F.expr(counted.format("source"))).alias("s"))
        .select("pair", "times", "s", F.explode(F.expr(counted.format("target"))).alias("t"))
        .selectExpr("pair", "s.word AS source", "t.word AS target", "double(s.n) AS places", "double(t.n * times) AS given")
    )
    cells = materialize(cells, "cells")
    # One row per source word of the pair: no more than the words of one text.
    rivals = Window.partitionBy("pair", "target")
    current = None
    for _ in range(rounds):
        claims = cells.withColumn("probability", F.lit(1.0)) if current is None else cells.join(current, ["source", "target"])
        claims = claims.withColumn("claim", F.col("places") * F.col("probability"))
        shared = claims.withColumn("share", F.col("given") * F.col("claim") / F.sum("claim").over(rivals))
        received = materialize(shared.groupBy("source", "target").agg(F.sum("share").alias("share")), "received")
        totals = received.groupBy("source").agg(F.sum("share").alias("total"))
        previous, current = current, materialize(
            received.join(totals, "source").select("source", "target", (F.col("share") / F.col("total")).alias("probability")),
            "translations",
        )
        discard(received, *([previous] if previous is not None else []))
    discard(cells)
    return current
