"""Remove passages that already stand in an earlier document, byte by byte.

Every run of 50 bytes holds an anchor: its 24-byte string with the smallest
hash, which equal runs share at the same place.  Only anchors of several
documents can lie in a repeated run.  The windows of text around them are brought
together and lined up by anchor.  A positional Burrows-Wheeler transform of the
windows then yields all runs that several of them share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize
from termweave.llm.common import partitions

RUN = 50
ANCHOR = 24
SIDE = RUN - ANCHOR
MIX = np.uint64(0x9E3779B97F4A7C15)
LAST = np.iinfo(np.int64).max
#: Windows that a task compares at once, about 400 bytes each.
BLOCK = 100_000
#: Table sizes up to which a side is sent to every executor, 8 bytes a row; larger ones are joined.
RESIDENT_KEYS = 10_000_000


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all runs of a text."""
    if len(raw) < RUN:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    eight = raw.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    hashes = _mixed(_mixed(_mixed(eight[:-16]) ^ eight[8:-8]) ^ eight[16:])
    lowest = _sliding(hashes, SIDE + 1, np.minimum)
    # A string is an anchor if it is the lowest of some run: then no run around it has a higher lowest one.
    padded = np.concatenate((np.zeros(SIDE, np.uint64), lowest, np.zeros(SIDE, np.uint64)))
    places = np.flatnonzero(_sliding(padded, SIDE + 1, np.maximum) == hashes)
    return places, hashes[places].view(np.int64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return values ^ values >> np.uint64(32)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best value of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept`` of every row; ``kept`` holds the bytes that stay.

    A byte goes if a run of 50 bytes around it also starts in a document with a
    smaller id.  Runs are compared byte by byte as the texts came in, and
    never cross documents.  ``n_spans`` counts the gaps.  A null text counts as
    empty.  Rows that repeat an id and a text get equal results; a null id counts
    as larger than any other.  Different texts under one id, or without one, take
    nothing from each other.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("raw")
    )
    # Where an id names several texts, a digest tells these apart; elsewhere it would only take room.
    digest = F.xxhash64("raw")
    named = rows.groupBy("doc").agg(F.min(digest).alias("least"), F.max(digest).alias("most"))
    rows = rows.withColumn("text", F.lit(0).cast("long") if named.where("least < most").isEmpty() else digest)
    # Later copies of a whole text go entirely and need no closer look.
    texts = rows.select("doc", F.sha2("raw", 256).alias("sha"), F.octet_length("raw").alias("n"))
    first = texts.where(F.col("n") >= RUN).groupBy(F.col("sha").alias("_sha")).agg(F.min("doc").alias("first"), F.max("doc").alias("latest"))
    copies = materialize(
        texts.join(first.where("first < latest"), F.col("sha") == F.col("_sha")).where("doc > first").select(F.col("doc").alias("_doc"), "sha").distinct(), "copies"
    )
    small = copies.count() * 8 <= RESIDENT_KEYS
    same = (F.col("doc") == F.col("_doc")) & (F.sha2("raw", 256) == F.col("sha"))
    single = rows.join(F.broadcast(copies) if small else copies, same, "left_anti").select("doc", "raw", "text")

    buckets = 4 * partitions(docs)
    shared = materialize(
        single.mapInArrow(lambda b: _pack_anchors(b, buckets), "bucket int, hashes binary")
        .repartition(partitions(docs), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_in_several, "anchor long"),
        "anchors",
    )
    held = np.sort(shared.toArrow().column("anchor").to_numpy()) if shared.count() <= RESIDENT_KEYS else None
    known = docs.sparkSession.sparkContext.broadcast(held)
    around = single.mapInArrow(lambda b: _surroundings(b, known.value), "anchor long, doc long, place int, around binary, text long")
    if held is None:
        around = around.join(shared, "anchor", "left_semi")
    spans = (
        around.repartition(partitions(docs), "anchor")
        .sortWithinPartitions("anchor", "doc")
        .mapInArrow(_repeated_runs, "doc long, text long, start int, stop int")
        .groupBy(F.col("doc").alias("_doc"), F.col("text").alias("_text"))
        .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    )
    whole = F.broadcast(copies) if small else copies
    marked = rows.join(whole.withColumn("copy", F.lit(True)), same, "left").select("id", "doc", "text", "raw", "copy")
    kind = docs.schema[id_col].dataType.simpleString()
    result = materialize(
        marked.join(spans, (F.col("doc") == F.col("_doc")) & (F.col("text") == F.col("_text")), "left")
        .select("id", "raw", "copy", "starts", "stops")
        .mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"),
        "kept",
    )
    discard(copies, shared)
    return result.withColumnRenamed("id", id_col)


def _raw(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", dtype=np.uint8)


def _pack_anchors(source: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each batch by bucket, once for each document up to two."""
    for batch in source:
        if not batch.num_rows:
            continue
        found = [np.unique(anchors(_raw(raw))[1]) for raw in batch.column(1)]
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(counts, 2))
        bucket = hashes.view(np.uint64) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        packed = [hashes[order[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.record_batch([pa.array(range(buckets), pa.int32()), pa.array(packed, pa.binary())], names=["bucket", "hashes"])


def _in_several(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors that more than one document holds."""

    def repeated(parts: list[bytes]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.frombuffer(b"".join(parts), dtype=np.int64), return_counts=True)
        return pa.record_batch([pa.array(hashes[counts > 1], pa.int64())], names=["anchor"])

    current, parts = None, []
    for batch in source:
        for bucket, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if bucket != current:
                yield repeated(parts)
                current, parts = bucket, []
            parts.append(hashes)
    yield repeated(parts)


def _surroundings(source: Iterable[pa.RecordBatch], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each shared anchor with all bytes that a run around it can reach.

    The last two bytes of ``around`` say how many of these the text has before
    the anchor, and how many from there on.
    """
    reach = np.arange(-SIDE, RUN)
    for batch in source:
        for doc, value, digest in zip(*batch.columns, strict=True):
            raw = _raw(value)
            places, hashes = anchors(raw)
            if known is not None and len(places):
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                here = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
                places, hashes = places[here], hashes[here]
            if len(places):
                text = np.pad(raw, (SIDE, RUN))[places[:, None] + SIDE + reach]
                inside = np.stack((np.minimum(places, SIDE), np.minimum(len(raw) - places, RUN)), axis=1)
                columns = [
                    pa.array(hashes),
                    pa.array(np.full(len(places), doc.as_py())),
                    pa.array(places, pa.int32()),
                    pa.array([row.tobytes() for row in np.hstack((text, inside.astype(np.uint8)))], pa.binary()),
                    pa.array(np.full(len(places), digest.as_py())),
                ]
                yield pa.record_batch(columns, names=["anchor", "doc", "place", "around", "text"])


def _repeated_runs(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches whose runs an earlier document holds.

    Rows come by anchor and then by document.  An anchor may fill many blocks:
    of those before, only windows with a run that was new are held.  Blocks are
    at least as long as what is held, so no window is compared too often.
    """
    held, waiting = [], []
    rows = lambda parts: sum(part.num_rows for part in parts)
    for batch in chain(source, [None]):
        if batch is not None:
            waiting.append(batch)
        if rows(waiting) >= (1 if batch is None else max(BLOCK, rows(held))):
            spans, held = _compare(pa.Table.from_batches(held + waiting), rows(held))
            waiting = []
            yield spans


def _compare(table: pa.Table, old: int) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
    """Repeated stretches of the rows from ``old`` on, and the rows that later ones must be compared with."""
    anchor, doc, place = (table.column(i).to_numpy() for i in range(3))
    around = table.column(3).combine_chunks().dictionary_encode()
    which = around.indices.to_numpy()
    windows = np.frombuffer(b"".join(around.dictionary.to_pylist()), dtype=np.uint8).reshape(-1, SIDE + RUN + 2)
    starts = np.arange(SIDE + 1)
    inside = windows[:, -2:].astype(np.int64)
    whole = (starts >= SIDE - inside[:, :1]) & (starts + RUN <= SIDE + inside[:, 1:])
    first = np.unique(which, return_index=True)[1]  # rows are sorted by document
    holders = first_holders(windows[:, :-2], doc[first], whole)

    new = whole & (holders == doc[first][:, None])
    open_rows = np.sort(first[new.any(axis=1) & (anchor[first] == anchor[-1])])
    gone = whole[which[old:]] & (holders[which[old:]] < doc[old:, None])
    edges = np.diff(np.pad(gone, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    start = place[old:][row] - SIDE + begin
    text = table.column(4).to_numpy()[old:][row]
    columns = [pa.array(doc[old:][row]), pa.array(text), pa.array(start, pa.int32()), pa.array(start + end - begin + RUN - 1, pa.int32())]
    return pa.record_batch(columns, names=["doc", "text", "start", "stop"]), table.take(pa.array(open_rows)).to_batches()


def first_holders(windows: np.ndarray, docs: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The smallest document with the same run, for each window and each start of a run in it.

    ``whole`` marks the runs that lie within their text; others hold nothing.

    The windows are ordered by their bytes from some column on.  A stable sort by
    the column before extends all groups of equal beginnings backwards at once.
    What neighbours have in common grows by one byte, or starts again from none,
    and is followed up to the length of a run.
    """
    count = len(windows)
    columns = np.ascontiguousarray(windows.T)
    holders = np.full(whole.shape, LAST)
    order = np.arange(count)
    common = np.zeros(count + 1, dtype=np.uint8)  # with the window before; one more ends the last range
    for at in reversed(range(len(columns))):
        byte = columns[at][order]
        moved = np.argsort(byte, kind="stable")
        byte, order = byte[moved], order[moved]
        shared = common[moved]
        # Windows that come together share the least of what those between them shared.
        apart = np.flatnonzero(np.diff(moved) > 1) + 1
        if len(apart):
            ranges = np.stack((moved[apart - 1] + 1, moved[apart] + 1), axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, ranges)[::2]
        common[1:count] = np.where(byte[1:] == byte[:-1], np.minimum(shared[1:], RUN - 1) + 1, 0)
        if at <= SIDE:
            differs = common[:count] < RUN
            held = np.where(whole[order, at], docs[order], LAST)
            least = np.minimum.reduceat(held, np.flatnonzero(differs))
            holders[order, at] = least[np.cumsum(differs) - 1]
    return holders


def _cut(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        results = []
        for value, copy, starts, stops in zip(*batch.columns[1:], strict=True):
            raw = _raw(value)
            depth = np.zeros(len(raw) + 1, dtype=np.int64)
            if copy.as_py():
                depth[0] = 1
            elif starts.is_valid:
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, stops.values.to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            results.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
        columns = [pa.array([r[i] for r in results], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.record_batch([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
