"""Read a release that was landed as tables.

Each landed table holds the lines of several release files of one entity,
with ``source_file`` naming the file a line came from.  A line belongs to a
slot when its ``source_file`` contains the slot's pattern; lines of any other
file (full history, stated relationships, other refsets) are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termweave import catalogue
from termweave.functions.codes import Rewrites
from termweave.sources.release import Release, finish


def _literal(value: object) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, bool):
        return "true" if value else "false"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tags(slot: catalogue.Slot) -> dict[str, object]:
    """The slot's name and attributes, as every one of its rows carries them."""
    tags: dict[str, object] = {"slot": slot.name, "package": slot.package}
    if slot.entity in (catalogue.DESCRIPTION, catalogue.DEFINITION, catalogue.LANGUAGE):
        tags |= {"lang": slot.lang, "grp": slot.group}
    if slot.entity == catalogue.LANGUAGE:
        tags |= {"dialect": slot.dialect, "is_gp": slot.is_gp}
    return tags


def _file_columns(entity: str) -> list[str]:
    return [f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in catalogue.schema_of(entity).fields]


def _slot_branch(slot: catalogue.Slot) -> str:
    """SELECT of one slot's rows: literal tags, then the typed file columns."""
    cols = [f"{_literal(value)} AS {name}" for name, value in _tags(slot).items()] + _file_columns(slot.entity)
    return f"SELECT {', '.join(cols)} FROM {{landed}} WHERE contains(source_file, {_literal(slot.pattern)})"


def scan_landed_entity(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """The rows of ``read_landed_entity`` in a single scan, for jobs that need every slot.

    Each line is compared with all patterns at once, so filters on a slot are
    not pushed down to the scan.
    """
    slots = catalogue.slots_of(entity)
    # Plain expressions, which Spark compiles; functions over arrays with a lambda are interpreted per line.
    named = [f"if(contains(source_file, {_literal(s.pattern)}), array({_literal(s.name)}), array())" for s in slots]
    tagged = f"SELECT *, explode(concat({', '.join(named)})) AS _slot FROM {{landed}}"
    cols = []
    for name in _tags(slots[0]):
        values = " ".join(f"WHEN {_literal(s.name)} THEN {_literal(_tags(s)[name])}" for s in slots)
        cols.append(f"CASE _slot {values} END AS {name}")
    cols += _file_columns(entity)
    return spark.sql(f"SELECT {', '.join(cols)} FROM ({tagged})", landed=spark.read.parquet(path))


def read_landed_entity(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Rows of ``entity``'s slots from one landed table, typed and tagged.

    One branch per slot (``UNION ALL``, the same layout as
    ``sources.release.slot_columns``): its ``source_file`` test is pushed to
    the Parquet scan, where row groups of other files are skipped by
    dictionary filtering; only the columns the job uses are read; and the
    slot's attributes are literals the optimizer can fold.  The statement is
    analysed once per entity.
    """
    branches = [_slot_branch(slot) for slot in catalogue.slots_of(entity)]
    return spark.sql("\nUNION ALL\n".join(branches), landed=spark.read.parquet(path))


def landed_lines(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """``slot`` and every column of the release files, as landed, for the lines of ``entity``'s slots."""
    slots = [f"struct({_literal(s.name)} AS slot, {_literal(s.pattern)} AS pattern)" for s in catalogue.slots_of(entity)]
    tagged = f"SELECT *, explode(filter(array({', '.join(slots)}), s -> contains(source_file, s.pattern))) AS _tag FROM {{landed}}"
    return spark.sql(f"SELECT _tag.slot AS slot, * EXCEPT (_tag, source_file) FROM ({tagged})", landed=spark.read.parquet(path))


def landed_paths(folder: str) -> dict[str, str]:
    """Default table paths below ``folder``: ``<folder>/<table>.parquet``."""
    return {
        entity: os.path.join(folder, f"{table}.parquet")
        for entity, table in catalogue.LANDED_TABLES.items()
    }


def load_landed(
    spark: SparkSession,
    folder: str | None = None,
    *,
    paths: dict[str, str] | None = None,
    rewrites: Rewrites | None = None,
    every_slot: bool = False,
) -> Release:
    """Load all sixteen slots from landed tables, decoded, nothing filtered.

    Give either ``folder`` (holding ``concept_snapshot.parquet`` and the
    other landed tables) or an explicit ``paths`` mapping per entity.  Set
    ``every_slot`` for a job that goes through all slots alike: it then scans
    each table once instead of once per slot.
    """
    read = scan_landed_entity if every_slot else read_landed_entity
    if paths is None:
        if folder is None:
            raise ValueError("give a folder or explicit paths")
        paths = landed_paths(folder)
    tables = {
        entity: finish(read(spark, paths[entity], entity), entity, rewrites)
        for entity in catalogue.ENTITIES
    }
    return Release(
        concepts=tables[catalogue.CONCEPT],
        descriptions=tables[catalogue.DESCRIPTION],
        definitions=tables[catalogue.DEFINITION],
        memberships=tables[catalogue.LANGUAGE],
        relationships=tables[catalogue.RELATIONSHIP],
    )
