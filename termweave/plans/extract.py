"""The whole run from release files: load, validate, prepare, denormalize, publish."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.codes import Rewrites
from termweave.functions.lineage import remove_folder, shared_folder, temporary_tables
from termweave.operators.quality import enforce, report, validation_report
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.plans.publish import provenance, publish
from termweave.operators.scope import split_id_filter
from termweave.sources.files import load_release_files
from termweave.sources.release import stage_release


def extract_release(
    spark: SparkSession,
    release_root: str,
    output_root: str,
    *,
    limit: int | None = None,
    id_filter: str | Sequence[str] | None = None,
    validate: bool = True,
    strict: bool = False,
    rewrites: Rewrites | None = None,
    run_date: datetime | None = None,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract a release into Parquet tables below ``output_root``.

    The release files are parsed once into a staged Parquet copy in the
    session's shared folder, and every later step reads that copy.  A bad line
    therefore stops the run before anything is written.  The copy and all other
    intermediate tables are deleted at the end, also after an error.

    ``patterns`` gives slots (by name) other file patterns than the usual ones.

    ``id_filter`` is a comma-separated list of concept ids as typed (or a
    sequence of ids); ``limit`` keeps the first n scope ids in string order
    (a negative n drops the last -n).  With ``validate`` the rows are checked
    and a ``violations`` table is written; with ``strict`` as well, any
    violation stops the run before anything is written.  Every table is
    replaced on a rerun.

    Returns ``output`` and ``row_count`` of every table written, read back
    from the written files.
    """
    ids = split_id_filter(id_filter) if isinstance(id_filter, str) or id_filter is None else tuple(id_filter)
    source = load_release_files(spark, release_root, rewrites=rewrites, patterns=patterns)
    staged = f"{shared_folder(spark).rstrip('/')}/termweave-release-{uuid.uuid4().hex}"
    try:
        with temporary_tables():
            release = stage_release(source, staged)
            tables: dict[str, DataFrame] = {}
            if validate:
                tables["violations"] = validation_report(release)
                if strict:
                    enforce(tables["violations"])
            prepared = prepare_release(release, limit=limit, id_filter=ids)
            tables.update(denormalize_release(prepared).as_dict())
            tables["coverage"] = prepared.coverage()
            tables["provenance"] = provenance(spark, source=release_root, run_date=run_date)
            written = publish(tables, output_root)
    finally:
        remove_folder(spark, staged)
    if validate and not strict:
        report(spark.read.parquet(written["violations"]))
    return reduce(
        DataFrame.unionByName,
        [
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("output"), "row_count"
            )
            for name, path in written.items()
        ],
    )
