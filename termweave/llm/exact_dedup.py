"""Exact deduplication by sorting whole texts.

Spark range-partitions the rows by sampled splitters and sorts each partition,
which puts equal texts next to each other.  A sweep compares each text with the
one before it.  Runs that go on in the next partition are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.lineage import materialize
from termweave.llm.common import batches, join_groups, keep_listed, partitions, tuples

HEAD_CHARS = 32

_SWEPT = pa.schema(
    [("id", pa.int64()), ("sha", pa.string()), ("run", pa.int64()), ("starts", pa.bool_()), ("edge", pa.string())]
)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their texts are, byte by byte; a null text counts
    as empty.  The row with the smallest (or ``keep="largest"``) integer id of
    each group stays.  A null id loses to any other; of rows that repeat an id
    and a text, one stays.  An empty table gives an empty result.

    The id takes part in the range partitioning, so the copies of one text
    spread over as many partitions as they need.
    """
    best_first = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns({"head": F.substring("text", 1, HEAD_CHARS), "sha": F.sha2("text", 256)})
    swept = materialize(
        rows.repartitionByRange(partitions(docs), "head", "sha", best_first)
        .sortWithinPartitions("head", "sha", "text", best_first)
        .select("id", "sha", "text")
        .mapInArrow(_compare_neighbours, "id long, sha string, run long, starts boolean, edge string"),
        "exact",
    )
    # The first and the last run of each partition: two rows each, however large the table.
    first_run = F.min("run").over(Window.partitionBy("edge"))
    links = (
        swept.where("edge is not null")
        .select(F.col("run").alias("_run"), first_run.alias("_first"))
        .where("_run <> _first")
        .distinct()
    )
    merged = (
        swept.where("edge is null")
        .join(F.broadcast(links), F.col("run") == F.col("_run"), "left")
        .select("id", "sha", F.coalesce("_first", "run").alias("run"), (F.col("starts") & F.col("_first").isNull()).alias("kept"))
    )
    best = F.max("id") if keep == "largest" else F.min("id")
    groups = merged.groupBy(F.col("run").alias("_group")).agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups, "groups")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    return join_groups(merged, groups, F.col("run") == F.col("_group"), "group_size", total)[0].select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256")
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of each text, with all its columns: the one that ``exact_groups`` keeps."""
    kept = exact_groups(docs, id_col, text_col, keep).where("kept")
    return keep_listed(docs, kept, id_col, "text_sha256", F.sha2(F.coalesce(text_col, F.lit("")), 256))


def _compare_neighbours(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts; at the end, name the texts at both edges."""

    def rows() -> Iterator[tuple]:
        run = TaskContext.get().partitionId() << 40
        first = previous = None
        for batch in source:
            for doc_id, sha, text in tuples(batch):
                starts = text != previous
                if starts:
                    run += 1
                    first = first or (run, text)
                    previous = text
                yield doc_id, sha, run, starts, None
        if first:
            yield None, None, first[0], None, first[1]
            yield None, None, run, None, previous

    return batches(rows(), _SWEPT)
