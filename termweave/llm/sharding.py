"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  The state is how many documents of each
group sit in each shard.  In every round each group asks to move its stragglers
to the shard that holds most of it.  Quotas let a move through only where the
shard has room, or in exchange for as many documents going the other way, so no
shard ever exceeds its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize
from termweave.llm.common import join_groups, partitions, running_total

ROW_OVERHEAD = 16


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", rounds: int = 12) -> DataFrame:
    """One row per document: ``id_col, size, text_crc32, law, shard, slot, grown_shard``.

    The law is ``rows``: the counts of any two shards differ by one at most.
    ``slot`` numbers each shard's rows from 0.  ``size`` is the UTF-8 length of
    the text plus 16.  ``grown_shard`` is null, since adding a shard moves rows
    between old ones.  A null text counts as empty.  Repeated rows and null ids
    are dealt out like others; an empty table gives an empty result.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(raw) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(raw).alias("crc"),
            F.xxhash64(raw).alias("grp"),
        ),
        "rows",
    )
    salts = 4 * partitions(docs)
    groups = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    cells = propagate(groups.where("n > 1"), quota, rounds, salts)

    # Linked documents take their group's places in order; the others fill what is left.
    held = _loads(cells, shards)
    ordered = F.array_sort(F.collect_list(F.struct("shard", "n")))
    places = cells.groupBy(F.col("grp").alias("_grp")).agg(ordered.alias("cells"), F.sum("n").alias("members"))
    linked, single = join_groups(rows, places, F.col("grp") == F.col("_grp"), "members", total)
    linked = running_total(linked.drop("_grp"), ["grp"], F.lit(1), F.col("id"), "place", salts)
    upto = F.expr("transform(sequence(1, size(cells)), i -> aggregate(slice(cells, 1, i), 0L, (t, c) -> t + c.n))")
    linked = linked.withColumn("upto", upto).withColumn(
        "shard", F.expr("cells[size(filter(upto, t -> t <= place))].shard")
    )
    free = [q - h for q, h in zip(quota, held, strict=True)]
    bounds = F.array(*[F.lit(sum(free[: s + 1])).cast("long") for s in range(shards)])
    single = running_total(single.withColumn("all", F.lit(0)), ["all"], F.lit(1), F.struct("id", "grp"), "place", salts).withColumn(
        "shard", F.size(F.filter(bounds, lambda t: t <= F.col("place")))
    )
    columns = ["id", "size", "crc", "shard"]
    placed = materialize(linked.select(columns).union(single.select(columns)), "placed")
    result = running_total(placed, ["shard"], F.lit(1), F.struct("id", "crc"), "slot", salts).select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
    discard(rows, cells)
    return result


def propagate(groups: DataFrame, quota: list[int], rounds: int, salts: int) -> DataFrame:
    """Where each group (``grp, n``) ends up: ``grp, shard, n``, within ``quota``."""
    shards = len(quota)
    dealt = running_total(groups.withColumn("all", F.lit(0)), ["all"], F.col("n"), F.col("grp"), "first", salts)
    # Deal the groups out like cards: place p goes to shard p modulo the number of shards.
    shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    below = lambda p: F.expr(f"({p} + {shards} - 1 - shard) div {shards}")
    cells = dealt.select("grp", "n", "first", shard).select(
        "grp", F.col("shard").cast("int").alias("shard"), (below("(first + n)") - below("first")).cast("long").alias("n")
    )
    cells = materialize(cells.where("n > 0"), "cells")
    for _ in range(rounds):
        free = [q - h for q, h in zip(quota, _loads(cells, shards), strict=True)]
        wishes = materialize(_wishes(cells, free), "wishes")
        # At most shards x shards sums, whatever the number of documents.
        flows = {(r["shard"], r["target"]): r["n"] for r in wishes.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()}
        passes = _quotas(flows, free)
        if not any(passes.values()):
            discard(wishes)
            break
        allowed = cells.sparkSession.createDataFrame([(s, t, n) for (s, t), n in passes.items()], "_s int, _t int, allowed long")
        queue = running_total(wishes, ["shard", "target"], F.col("n"), F.col("grp"), "before", salts)
        moves = (
            queue.join(F.broadcast(allowed), (F.col("shard") == F.col("_s")) & (F.col("target") == F.col("_t")))
            .withColumn("moved", F.least("n", F.col("allowed") - F.col("before")))
            .where("moved > 0")
        )
        change = moves.select("grp", F.explode(_both_ends()).alias("c")).select("grp", "c.shard", "c.n")
        old, cells = cells, materialize(
            cells.union(change).groupBy("grp", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells"
        )
        discard(old, wishes)
    return cells


def _both_ends() -> Column:
    leave = F.struct(F.col("shard").alias("shard"), (-F.col("moved")).alias("n"))
    arrive = F.struct(F.col("target").alias("shard"), F.col("moved").alias("n"))
    return F.array(leave, arrive)


def _loads(cells: DataFrame, shards: int) -> list[int]:
    """How many linked documents each shard holds: one number per shard."""
    sums = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [sums.get(s, 0) for s in range(shards)]


def _wishes(cells: DataFrame, free: list[int]) -> DataFrame:
    """Cells that want to join their group's largest cell, one with room if there is any."""
    room = F.array(*[F.lit(f > 0) for f in free])
    rank = F.struct("n", (-F.col("shard")).alias("s"))
    open_rank = F.max(F.when(room[F.col("shard")], rank))
    best = cells.groupBy(F.col("grp").alias("_grp")).agg(F.coalesce(open_rank, F.max(rank)).alias("best"))
    return (
        cells.join(best, F.col("grp") == F.col("_grp"))
        .where(rank < F.col("best"))
        .select("grp", "shard", "n", (-F.col("best.s")).alias("target"))
    )


def _quotas(flows: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may go from each shard to each other one in this round."""
    left, passes = list(free), {}
    for (s, t), wanted in sorted(flows.items()):
        swapped = min(wanted, flows.get((t, s), 0))
        extra = min(wanted - swapped, left[t])
        left[t] -= extra
        passes[s, t] = swapped + extra
    return passes
