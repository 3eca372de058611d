"""The concept scope: which concepts the extract covers, in which order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NORWEGIAN_DESCRIPTIONS = "description_no_no"


def active_concepts(concepts: DataFrame) -> DataFrame:
    """Distinct ids of active overlaid concepts of either package, as ``conceptId``."""
    return concepts.select(F.col("id").alias("conceptId")).where(F.col("conceptId").isNotNull()).distinct()


def described_concepts(descriptions: DataFrame) -> DataFrame:
    """Distinct concepts with at least one active Norwegian description, of any type."""
    return (
        descriptions.where(F.col("slot") == NORWEGIAN_DESCRIPTIONS)
        .select("conceptId")
        .where(F.col("conceptId").isNotNull())
        .distinct()
    )


def concept_scope(described: DataFrame, active: DataFrame) -> DataFrame:
    """Concepts that are both described in Norwegian and active.

    Both are sets that grow with the release, so they are joined by sorting, however small their files look.
    """
    return described.join(active.hint("merge"), "conceptId", "left_semi")


def coverage_counts(active: DataFrame, described: DataFrame) -> DataFrame:
    """One row: sizes of the active set, the described set and their intersection.

    Both sets are tagged, stacked and grouped once, so the three sizes cost a
    single shuffle.
    """
    flagged = (
        active.select("conceptId", F.lit(True).alias("a"), F.lit(False).alias("d"))
        .unionByName(described.select("conceptId", F.lit(False).alias("a"), F.lit(True).alias("d")))
        .groupBy("conceptId")
        .agg(F.max("a").alias("a"), F.max("d").alias("d"))
    )
    return flagged.agg(
        F.count_if(F.col("a")).alias("active"),
        F.count_if(F.col("d")).alias("described"),
        F.count_if(F.col("a") & F.col("d")).alias("in_scope"),
    )


def split_id_filter(text: str | None) -> tuple[str, ...] | None:
    """Split a comma-separated id filter as typed: no trimming, empty means unset."""
    if not text:
        return None
    return tuple(text.split(","))


def filter_ids(scope: DataFrame, ids: Sequence[str] | DataFrame | None) -> DataFrame:
    """Keep the scope ids that are listed; listed ids outside the scope are ignored.

    ``ids`` is a literal list (as typed by a user) or a one-column DataFrame of
    ``conceptId``.  An empty or missing list means no filter.
    """
    if ids is None:
        return scope
    if isinstance(ids, DataFrame):
        return scope.join(ids.select("conceptId").distinct(), "conceptId", "left_semi")
    if len(ids) == 0:
        return scope
    return scope.where(F.col("conceptId").isin(list(dict.fromkeys(ids))))


def apply_limit(ranked_ids: DataFrame, limit: int | None) -> DataFrame:
    """Limit ranked ids: ``n > 0`` keeps the first n, ``n < 0`` drops the last -n.

    0 and None mean no limit.  The limit counts concepts, never output rows.
    """
    if not limit:
        return ranked_ids
    if limit > 0:
        return ranked_ids.where(F.col("rank") <= F.lit(limit))
    total = ranked_ids.agg(F.count(F.lit(1)).alias("n"))
    return ranked_ids.where(F.col("rank") <= total.scalar() + F.lit(limit))
