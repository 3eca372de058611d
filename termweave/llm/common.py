"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def partitions(df: DataFrame) -> int:
    """How many partitions a shuffle of this session makes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ascii_lower(column: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(column, UPPER, UPPER.lower())


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Pack a stream of tuples into Arrow batches, holding ``size`` rows at most."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pack(held, schema)
            held = []
    if held:
        yield pack(held, schema)


def pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.record_batch(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def running_total(df: DataFrame, keys: list[str], value: Column, spread: Column, out: str, salts: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows with the same ``keys``.

    A key may hold any share of the rows: they are dealt over ``salts`` groups
    by ``spread``, summed up there, and shifted by the sums of earlier groups.
    Rows with equal ``spread`` follow each other in an arbitrary order.  With a
    value of 1, this numbers the rows of each key from 0 without gaps.
    """
    earlier = (Window.unboundedPreceding, -1)
    salted = df.withColumns({"_salt": F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"), "_value": value})
    sums = salted.groupBy(*keys, "_salt").agg(F.sum("_value").alias("_sum"))
    offset = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_salt").rowsBetween(*earlier))
    offsets = sums.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_salt").alias("__salt"), offset.alias("_offset"))
    place = F.sum("_value").over(Window.partitionBy(*keys, "_salt").orderBy(spread).rowsBetween(*earlier))
    same = F.col("_salt") == F.col("__salt")
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    return (
        salted.withColumn("_place", place)
        .join(offsets, same)
        .withColumn(out, F.coalesce("_offset", F.lit(0)) + F.coalesce("_place", F.lit(0)))
        .drop("_salt", "_value", "_place", "_offset", "__salt", *[f"_{k}" for k in keys])
    )


def join_groups(rows: DataFrame, groups: DataFrame, same: Column, size: str, total: int) -> tuple[DataFrame, DataFrame]:
    """Rows with the columns of their group, and the rows without one.

    A group may hold any share of all ``total`` rows, which a shuffle by group
    would send to one task.  Groups with over a thousandth of the rows number
    under a thousand, so these are broadcast and their rows stay where they are.
    ``same`` compares a row with a group and ``size`` names the group's row count.
    """
    large = F.col(size) * 1000 > total
    hot, others = F.broadcast(groups.where(large)), groups.where(~large)
    rest = rows.join(hot, same, "left_anti")
    return rows.join(hot, same).union(rest.join(others, same)), rest.join(others, same, "left_anti")


def keep_listed(docs: DataFrame, kept: DataFrame, id_col: str, digest_col: str, digest: Column) -> DataFrame:
    """The rows of ``docs`` whose id and text digest stand in ``kept``, one row for each such pair.

    Ids may be null or name several texts, so an id alone would keep too many rows
    or none.  ``digest`` computes from ``docs`` what ``digest_col`` of ``kept`` holds.
    """
    key = lambda of: F.concat_ws(" ", F.col(id_col).cast("long").cast("string"), of.cast("string")).alias("_row_key")
    listed = kept.select(key(F.col(digest_col)))
    # A join by sorting leaves the rows dealt out by key, so dropping repeats needs no further shuffle.
    return docs.select("*", key(digest)).join(listed, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves the remainder ``fold``; null ids count as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
