"""Cutting lineage for results that feed several later joins."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PATHS: dict[int, tuple[DataFrame, str]] = {}
#: Sets of more keys than this are not sent to every executor; in memory a key takes about 100 bytes.
BROADCAST_KEYS = 200_000
#: Tables are stored in row groups of about this size.  Each task holds a whole one of what it reads, and one of what it writes.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, on storage that all executors share.

    This is the session's checkpoint folder (``spark.checkpoint.dir``), or the
    warehouse folder where no checkpoint folder is set.
    """
    sc = spark.sparkContext
    return (
        sc.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def stable_folder(spark: SparkSession) -> str:
    """Shared storage under a name that later sessions with the same settings find again.

    Spark adds a random folder of its own to the checkpoint path in every
    session, so this is the configured path, without that folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured or not current:
        return configured or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.dirname(current.rstrip("/"))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    The result survives the loss of executors, and the planner sees its real
    size when it decides whether a join side is small enough to broadcast.
    ``discard`` deletes the table once nothing reads it any more.
    """
    path = os.path.join(shared_folder(df.sparkSession), f"termweave-{name}-{uuid.uuid4().hex}")
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[id(table)] = (table, path)
    return table


def as_keys(stored: DataFrame, size: int | None = None) -> DataFrame:
    """Let joins to a stored set of keys go by the number of keys, not by the size of its files.

    Ids are stored so tightly that the planner takes millions of them for a small
    table; broadcasting them fills the memory of the driver and of every executor.
    Large sets are therefore joined by sorting.  Give the ``size`` where it is known already.
    """
    return stored.hint("merge") if (stored.count() if size is None else size) > BROADCAST_KEYS else stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` wrote; other DataFrames are left alone."""
    for table in tables:
        _, path = _PATHS.pop(id(table), (None, None))
        if path is not None:
            remove_folder(table.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside the block, also after an error."""
    before = set(_PATHS)
    try:
        yield
    finally:
        discard(*[table for key, (table, _) in list(_PATHS.items()) if key not in before])


def keep(table: DataFrame) -> DataFrame:
    """Let a table that ``materialize`` wrote outlive the ``temporary_tables`` block around it."""
    _PATHS.pop(id(table), None)
    return table
