"""Problems of a release that allowed-value rules can't see."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import as_keys, materialize
from termweave.operators.hierarchy import is_a_components, is_a_edges
from termweave.sources.release import Release


def conflicting_lines(lines: DataFrame) -> DataFrame:
    """``slot, id`` of ids whose lines in one slot differ in some column; null equals null."""
    content = F.struct(*[c for c in lines.columns if c not in ("slot", "id")])
    ends = lines.where("id IS NOT NULL").groupBy("slot", "id").agg(F.min(content).alias("a"), F.max(content).alias("b"))
    return ends.where("NOT (a <=> b)").select("slot", "id")


def unknown_references(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """``slot, id, value``: distinct rows whose ``column`` is null or not an ``id`` of ``known``.

    ``known`` holds distinct ids and is best a stored table: the rows that refer
    to one much-used id can then be split over several tasks.
    """
    referring = rows.select("slot", "id", F.col(column).alias("value"))
    return referring.join(known.select(F.col("id").alias("value")), "value", "left_anti").select("slot", "id", "value").distinct()


def audit_release(release: Release, active: Release, lines: list[DataFrame]) -> DataFrame:
    """One row per problem: ``rule, slot, id, value``.

    * ``conflict``: lines of one slot share an id but differ.
    * ``concept``, ``component``, ``source``, ``destination``: an active row
      refers to an id that no line of the release has, or to none.
    * ``cycle``: a concept is its own ancestor; ``value`` is the least id of the
      concepts that are each other's ancestors with it.

    ``release`` holds all lines, ``active`` the active ones after the overlay, and
    ``lines`` the full lines per entity: ``slot`` and every column of the files.
    """
    texts = active.descriptions.select("slot", "id", "conceptId").union(active.definitions.select("slot", "id", "conceptId"))
    components = as_keys(materialize(release.descriptions.select("id").union(release.definitions.select("id")).distinct(), "components"))
    concepts = as_keys(materialize(release.concepts.select("id").distinct(), "concepts"))
    problems = [
        ("concept", unknown_references(texts, "conceptId", concepts)),
        ("component", unknown_references(active.memberships, "referencedComponentId", components)),
        ("source", unknown_references(active.relationships, "sourceId", concepts)),
        ("destination", unknown_references(active.relationships, "destinationId", concepts)),
        *[("conflict", conflicting_lines(df).withColumn("value", F.lit(None).cast("string"))) for df in lines],
        (
            "cycle",
            is_a_components(is_a_edges(active.relationships, loops=True)).select(
                F.lit(None).cast("string").alias("slot"), F.col("conceptId").alias("id"), F.col("componentId").alias("value")
            ),
        ),
    ]
    return reduce(DataFrame.union, [df.select(F.lit(rule).alias("rule"), "slot", "id", "value") for rule, df in problems])
