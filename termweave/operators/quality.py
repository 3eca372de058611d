"""Allowed-value validation of loaded rows.  Validation observes; it drops nothing."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import catalogue
from termweave.sources.release import Release

log = logging.getLogger(__name__)

VIOLATION_COLUMNS = ("slot", "id", "column", "value")


def entity_violations(df: DataFrame, entity: str) -> DataFrame | None:
    """One row per row and broken rule: slot, id, column name and value as text.

    A null in a checked column breaks the rule.  Each row is checked in one
    narrow pass, without a shuffle; only rows that break a rule are taken apart.
    """
    rules = catalogue.VALIDATION_RULES[catalogue.SCHEMA_OF[entity]]
    if not rules:
        return None
    broken = {column: ~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)) for column, allowed in rules.items()}
    failures = [
        F.when(fails, F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value")))
        for column, fails in broken.items()
    ]
    return (
        df.where(reduce(Column.__or__, broken.values()))
        .select("slot", "id", F.explode(F.array(*failures)).alias("v"))
        .where("v IS NOT NULL")
        .select("slot", "id", "v.column", "v.value")
    )


def validation_report(release: Release) -> DataFrame:
    """Violations of all sixteen slots, after decoding and before any overlay."""
    parts = [entity_violations(release.table(e), e) for e in catalogue.ENTITIES]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def slot_catalogue(spark: SparkSession) -> DataFrame:
    """The sixteen slot names with their entity and pattern (a fixed, tiny table)."""
    return spark.createDataFrame(
        [(s.name, s.entity, s.package, s.pattern) for s in catalogue.SLOTS],
        "slot string, entity string, package string, pattern string",
    )


def validation_gate(spark: SparkSession, violations: DataFrame) -> DataFrame:
    """Pass or fail per slot: a slot passes when it has no violation."""
    failing = violations.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    return (
        slot_catalogue(spark)
        .join(failing, "slot", "left")
        .select("slot", F.col("n").isNull().alias("passed"))
    )


class ValidationError(ValueError):
    """Raised by strict validation when any slot has a violation."""


def enforce(violations: DataFrame) -> None:
    """Strict mode: raise before anything is written if any row breaks a rule."""
    first = violations.take(1)
    if first:
        row = first[0]
        raise ValidationError(
            f"validation failed: slot {row['slot']} id {row['id']} has {row['column']}={row['value']!r}"
        )


def report(violations: DataFrame) -> None:
    """Lenient mode: log the number of violations per slot."""
    for row in violations.groupBy("slot").count().collect():
        log.warning("slot %s: %d rows break an allowed-value rule", row["slot"], row["count"])
