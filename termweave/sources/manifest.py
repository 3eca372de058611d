"""Resolve each slot to the one release file whose path contains its pattern."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import catalogue

# A snapshot file: <package folder>/Snapshot/<at least one folder>/<name>.txt
SNAPSHOT_FILE = r"^[^/]+/Snapshot/([^/]+/)+[^/]*\.txt$"


def candidate_files(paths: DataFrame) -> DataFrame:
    """Distinct relative paths that may hold a slot (a path listed twice counts once)."""
    return paths.select("path").where(F.col("path").rlike(SNAPSHOT_FILE)).distinct()


def slot_patterns(spark: SparkSession, patterns: Mapping[str, str] | None = None) -> DataFrame:
    """The pattern of each slot; ``patterns`` replaces those of the slots it names."""
    own = patterns or {}
    if unknown := set(own) - {s.name for s in catalogue.SLOTS}:
        raise ValueError(f"unknown slot(s): {', '.join(sorted(unknown))}")
    return spark.createDataFrame(
        [(s.name, s.entity, own.get(s.name, s.pattern)) for s in catalogue.SLOTS],
        "slot string, entity string, pattern string",
    )


def slot_matches(paths: DataFrame, patterns: Mapping[str, str] | None = None) -> DataFrame:
    """``slot``, ``entity``, ``n`` (matching files) and ``path`` (the smallest match).

    The sixteen patterns form a fixed, tiny table, so it is broadcast to the
    substring test; the listing is streamed.
    """
    spark = paths.sparkSession
    wanted = slot_patterns(spark, patterns)
    candidates = candidate_files(paths)
    matched = candidates.join(F.broadcast(wanted), F.col("path").contains(F.col("pattern")), "inner")
    per_slot = matched.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("path"))
    return wanted.join(per_slot, "slot", "left").select(
        "slot", "entity", F.coalesce("n", F.lit(0)).alias("n"), "path"
    )


def resolve_manifest(paths: DataFrame) -> DataFrame:
    """``slot`` and ``path`` of its single matching file.

    Evaluating the result fails, naming the slot, when a slot has no match
    or several.  The check is a filter, so it also runs when only some columns
    or the row count are asked for.
    """
    fault = F.when(F.col("n") == 0, F.lit("no release file for slot ")).otherwise(F.lit("several release files for slot "))
    single = F.when(F.col("n") == 1, F.lit(True)).otherwise(F.raise_error(F.concat(fault, F.col("slot"))).cast("boolean"))
    return slot_matches(paths).where(single).select("slot", "path")
