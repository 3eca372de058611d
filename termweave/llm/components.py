"""Connected components by alternating star steps, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``).

    The root is the smallest node of the component.  Every round links each
    node's larger neighbours, then its smaller ones, to the smallest node it
    knows, until each component is one star.  The number of rounds grows with
    the logarithm of the longest chain.  Loops and repeated links do no harm.
    """
    stars = materialize(_ordered(links), "links")
    before = None
    while before != (state := _state(stars)):
        before, old = state, stars
        large = materialize(_large_star(old), "links")
        stars = materialize(_small_star(large), "links")
        discard(old, large)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger node to the smaller one, without loops or repeats."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    moved = links.join(least, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
