"""Read a release from its tab-separated snapshot files.

The release root holds one folder per package; each slot is the single file
below ``<package>/Snapshot/<folder>/...`` whose path contains the slot's
pattern.  Files are UTF-8, tab-separated, with a header and no quoting:
quotes are data, an empty field is null, and nothing is trimmed.

A large file may also come in parts, each with the header, in a folder that has
the file's name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import catalogue
from termweave.functions.codes import Rewrites
from termweave.sources.manifest import slot_matches
from termweave.sources.release import Release, finish, slot_columns, stack_slots


TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    # Lines with too many or too few fields stop the job; without pruning off, unread columns hide them.
    "mode": "FAILFAST",
    "columnPruning": "false",
    "multiLine": "false",
    "encoding": "UTF-8",
}


def list_release(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every file below ``root``, relative to it, empty files included.

    A folder named ``*.txt`` counts as one file, whatever its parts are called.
    A release holds a few dozen files, so the listing runs on the driver.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(top):
        raise FileNotFoundError(f"release root not found: {root}")
    start = len(store.makeQualified(top).toString().rstrip("/")) + 1
    found, paths = store.listFiles(top, True), {}
    while found.hasNext():
        path = found.next().getPath().toString()[start:]
        paths[re.sub(r"\.txt/.*", ".txt", path)] = None
    return spark.createDataFrame([(path,) for path in paths], "path string")


def collect_manifest(spark: SparkSession, root: str, patterns: Mapping[str, str] | None = None) -> dict[str, str]:
    """Slot name to absolute path of its file; raises on a missing or ambiguous slot.

    Only the sixteen manifest rows reach the Spark driver.
    """
    rows = slot_matches(list_release(spark, root), patterns).collect()
    if all(row["n"] == 0 for row in rows):
        raise FileNotFoundError(f"no snapshot files below {root}")
    missing = sorted(row["slot"] for row in rows if row["n"] == 0)
    if missing:
        raise FileNotFoundError(f"no release file for slot(s): {', '.join(missing)}")
    several = sorted(row["slot"] for row in rows if row["n"] > 1)
    if several:
        raise ValueError(f"several release files for slot(s): {', '.join(several)}")
    return {row["slot"]: f"{root.rstrip('/')}/{row['path']}" for row in rows}


def is_integer(column: str, slot: str) -> Column:
    """A filter that keeps every row, and fails the job on text that is no integer."""
    raw = F.col(column)
    bad = raw.isNotNull() & raw.try_cast("long").isNull()
    message = F.concat(F.lit(f"non-integer {column} in slot {slot}: "), raw)
    return F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))


def read_slot(spark: SparkSession, path: str, slot: str) -> DataFrame:
    """Read one slot file: columns selected by header name, ``active`` as an integer."""
    entity = catalogue.SLOT_BY_NAME[slot].entity
    raw = spark.read.options(**TSV_OPTIONS).csv(path).where(is_integer("active", slot))
    cols = [
        F.col(name).try_cast("long" if name == "active" else "string").alias(name)
        for name in catalogue.columns_of(entity)
    ]
    return raw.select(*slot_columns(catalogue.SLOT_BY_NAME[slot]), *cols)


def scan_entity(spark: SparkSession, manifest: dict[str, str], entity: str) -> DataFrame:
    """All slot files of one entity, stacked, undecoded."""
    return stack_slots([read_slot(spark, manifest[s.name], s.name) for s in catalogue.slots_of(entity)])


def load_release_files(
    spark: SparkSession,
    root: str,
    *,
    rewrites: Rewrites | None = None,
    manifest: dict[str, str] | None = None,
    patterns: Mapping[str, str] | None = None,
) -> Release:
    """Load all sixteen slots from the files below ``root``, decoded, nothing filtered.

    ``patterns`` gives slots other file patterns than the usual ones.
    """
    manifest = manifest or collect_manifest(spark, root, patterns)
    tables = {e: finish(scan_entity(spark, manifest, e), e, rewrites) for e in catalogue.ENTITIES}
    return Release(
        concepts=tables[catalogue.CONCEPT],
        descriptions=tables[catalogue.DESCRIPTION],
        definitions=tables[catalogue.DEFINITION],
        memberships=tables[catalogue.LANGUAGE],
        relationships=tables[catalogue.RELATIONSHIP],
    )
