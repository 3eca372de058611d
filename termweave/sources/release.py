"""The loaded release: one tall DataFrame per entity, every row tagged with its slot."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from termweave import catalogue
from termweave.functions.codes import Rewrites, apply_rewrites


@dataclass(frozen=True)
class Release:
    """Decoded rows of all sixteen slots, before any overlay or filter.

    ``concepts``, ``descriptions``, ``definitions``, ``memberships`` and
    ``relationships`` each stack the slots of one entity.  Besides the file
    columns every row carries ``slot`` and ``package``; texts and members
    also carry ``lang`` and ``grp`` (the package-and-language group members
    refer to), and members carry ``dialect`` and ``is_gp``.
    """

    concepts: DataFrame
    descriptions: DataFrame
    definitions: DataFrame
    memberships: DataFrame
    relationships: DataFrame

    def table(self, entity: str) -> DataFrame:
        return getattr(self, _FIELD[entity])

    def with_table(self, entity: str, df: DataFrame) -> Release:
        return replace(self, **{_FIELD[entity]: df})

    def map(self, fn) -> Release:
        """Apply ``fn(entity, df)`` to every table."""
        return Release(**{_FIELD[e]: fn(e, self.table(e)) for e in catalogue.ENTITIES})


_FIELD = {
    catalogue.CONCEPT: "concepts",
    catalogue.DESCRIPTION: "descriptions",
    catalogue.DEFINITION: "definitions",
    catalogue.LANGUAGE: "memberships",
    catalogue.RELATIONSHIP: "relationships",
}


def slot_columns(slot: catalogue.Slot) -> list[Column]:
    """``slot`` and its static attributes, as literal columns.

    Literal tags let the optimizer fold filters such as ``slot = 'x'`` or
    ``lang = 'no'``: a stacked table then only scans, overlays and joins the
    slots a consumer actually uses.
    """
    cols = [F.lit(slot.name).alias("slot"), F.lit(slot.package).alias("package")]
    if slot.entity in (catalogue.DESCRIPTION, catalogue.DEFINITION, catalogue.LANGUAGE):
        cols += [F.lit(slot.lang).alias("lang"), F.lit(slot.group).alias("grp")]
    if slot.entity == catalogue.LANGUAGE:
        cols += [F.lit(slot.dialect).cast("string").alias("dialect"), F.lit(slot.is_gp).alias("is_gp")]
    return cols


def stack_slots(parts: list[DataFrame]) -> DataFrame:
    """Stack the tagged rows of several slots of one entity (same column order)."""
    return reduce(DataFrame.union, parts)


def finish(df: DataFrame, entity: str, rewrites: Rewrites | None) -> DataFrame:
    """Decode codes (or apply caller rewrites) on the stacked slots."""
    return apply_rewrites(df, entity, rewrites)


def stage_release(release: Release, folder: str) -> Release:
    """Write the release once as Parquet below ``folder`` and read it back.

    Each entity is one write, partitioned by slot, so every source file is
    parsed exactly once; later jobs read columnar data with column pruning.
    The slots are read back as literal-tagged branches, like the loaders
    produce, so slot filters still fold.  Values are stored as they are
    (already decoded); an empty slot reads back as an empty branch.
    """
    spark = release.concepts.sparkSession
    tables: dict[str, DataFrame] = {}
    for entity in catalogue.ENTITIES:
        path = f"{folder.rstrip('/')}/{entity}"
        data_cols = list(catalogue.columns_of(entity))
        release.table(entity).select("slot", *data_cols).write.partitionBy("slot").parquet(path)
        schema = StructType([*catalogue.schema_of(entity).fields, StructField("slot", StringType())])
        staged = spark.read.schema(schema).parquet(path)
        tables[entity] = stack_slots(
            [
                staged.where(F.col("slot") == slot.name).select(*slot_columns(slot), *data_cols)
                for slot in catalogue.slots_of(entity)
            ]
        )
    return Release(
        concepts=tables[catalogue.CONCEPT],
        descriptions=tables[catalogue.DESCRIPTION],
        definitions=tables[catalogue.DEFINITION],
        memberships=tables[catalogue.LANGUAGE],
        relationships=tables[catalogue.RELATIONSHIP],
    )
