"""Code free-text notes as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import materialize, temporary_tables
from termweave.functions.wording import words
from termweave.operators.mentions import find_mentions

MENTIONS = "doc_id long, wording string, mentions long, concepts long, conceptId string"


def code_notes(notes: DataFrame, index: DataFrame, root: str) -> DataFrame:
    """Take up all notes that have arrived, and return the mentions found so far.

    ``notes`` is a stream of ``doc_id`` and ``text`` (null is an empty note),
    ``index`` comes from ``operators.mentions.wording_index``.  Mentions are
    written below ``<root>/mentions``, one folder per batch, and
    ``<root>/progress`` records the batches taken.  Run it again with the same
    ``root`` for later notes, or after a stop: a batch that wasn't finished is
    taken again and replaces its folder, so no note is lost or counted twice.
    """
    spark = notes.sparkSession
    table = os.path.join(root, "mentions")

    def write(batch: DataFrame, number: int) -> None:
        with temporary_tables():
            taken = materialize(batch.select("doc_id", words(F.col("text")).alias("words")), "notes")
            find_mentions(taken, index).write.mode("overwrite").parquet(os.path.join(table, f"batch={number}"))

    # An empty batch, so that there is a table before the first note.
    spark.createDataFrame([], MENTIONS).write.mode("overwrite").parquet(os.path.join(table, "batch=-1"))
    stream = notes.writeStream.foreachBatch(write).trigger(availableNow=True)
    stream.option("checkpointLocation", os.path.join(root, "progress")).start().awaitTermination()
    return spark.read.schema(MENTIONS + ", batch long").parquet(table).drop("batch")
