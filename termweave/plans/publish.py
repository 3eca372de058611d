"""Publish outputs as Parquet tables, with a provenance table per run."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termweave.functions.lineage import stable_folder

PROVENANCE_SCHEMA = (
    "stage string, title string, description string, date string, "
    "type string, source string, parent_stage string"
)


def provenance(spark: SparkSession, *, source: str, run_date: datetime | None = None) -> DataFrame:
    """Two stages: the raw (loaded and restricted) release and the denormalized outputs.

    ``date`` is the ISO 8601 time of the run with its time zone (UTC unless a
    date is passed in).  The denormalized stage names the raw stage as its
    parent.
    """
    date = (run_date or datetime.now(timezone.utc)).isoformat()
    rows = [
        (
            "raw",
            "Raw release dataset",
            "Snapshot slots of the base edition and the national extension, decoded, "
            "overlaid, active only and restricted to the concept scope",
            date,
            "Prepared",
            f"termweave.plans.prepare.prepare_release({source})",
            None,
        ),
        (
            "denormalized",
            "Denormalized release dataset",
            "Concept ids, terms, definitions and relations of the concept scope",
            date,
            "Outputs",
            "termweave.plans.prepare.denormalize_release",
            "raw",
        ),
    ]
    return spark.createDataFrame(rows, PROVENANCE_SCHEMA)


def run_output_root(spark: SparkSession, job: str, source: str) -> str:
    """The output folder of a job over one input, the same in every session.

    It lies in the folder named by ``spark.checkpoint.dir`` when that is set,
    else in the session's warehouse folder.
    """
    return os.path.join(stable_folder(spark).rstrip("/"), "termweave-output", job, os.path.basename(source.rstrip("/")))


def publish(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table to ``<root>/<name>`` as Parquet, replacing earlier output.

    A rerun after a stop overwrites; it never appends.  A ``violations`` table
    that an earlier, validated run left is emptied when this run has none, so
    that it isn't taken for this run's.
    """
    written = {}
    if tables and "violations" not in tables:
        empty_stale(next(iter(tables.values())).sparkSession, os.path.join(root, "violations"))
    for name, df in tables.items():
        path = os.path.join(root, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


def empty_stale(spark: SparkSession, path: str) -> None:
    """Replace the rows of an existing table by none."""
    try:
        stale = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    spark.createDataFrame([], stale.schema).write.mode("overwrite").parquet(path)
