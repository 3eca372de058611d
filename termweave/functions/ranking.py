"""Global 1-based positions in sort order, computed without a single-task window.

``row_number() OVER (ORDER BY k)`` moves every row into one task.  Here the
rows are range-partitioned and sorted by Spark, each row records its
partition and its place inside the partition, and a per-partition row count
(one row per partition, so bounded by the partition count) gives each
partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.lineage import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order_col: str, position_col: str = "rank") -> DataFrame:
    """Add ``position_col``: the row's 1-based position in ascending ``order_col``.

    Strings sort by code point (binary order).  With distinct keys the result
    is deterministic; ties get consecutive positions in an arbitrary order.
    """
    tagged = df.orderBy(F.col(order_col).asc()).withColumn(
        "_tw_row", F.monotonically_increasing_id()
    )
    tagged = materialize(
        tagged.select(
            "*",
            F.shiftright("_tw_row", _LOCAL_BITS).alias("_tw_part"),
            (F.col("_tw_row") - F.shiftleft(F.shiftright("_tw_row", _LOCAL_BITS), _LOCAL_BITS)).alias(
                "_tw_local"
            ),
        ).drop("_tw_row"),
        "positions",
    )
    # One row per partition: a global window over it is bounded by the
    # partition count, and so is the broadcast of the offsets.
    counts = tagged.groupBy("_tw_part").agg(F.count(F.lit(1)).alias("_tw_n"))
    offsets = counts.select(
        "_tw_part",
        (
            F.sum("_tw_n").over(
                Window.orderBy("_tw_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("_tw_n")
        ).alias("_tw_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_tw_part")
        .withColumn(position_col, F.col("_tw_offset") + F.col("_tw_local") + F.lit(1))
        .drop("_tw_part", "_tw_local", "_tw_offset")
    )
