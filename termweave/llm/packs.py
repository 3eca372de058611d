"""Texts in packs, which look up what they hold in tables of any size.

A pack is some megabytes of text in one row.  It asks about everything it holds once:
the keys go out in parcels, one for each range of keys, and each range answers all
packs.  So frequent keys are asked for once in each pack, no task needs the whole
table, and a key and its answer take a few bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_BYTES = 4 << 20
#: So many bytes of text have their keys in one range.
RANGE_BYTES = 16 << 20

PARCEL = "pack long, part long, keys binary, counts binary"
_PARCEL = pa.schema([("pack", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
ANSWER = "pack long, part long, counts binary, distinct long, total long"
_ANSWER = pa.schema([("pack", pa.int64()), ("part", pa.int64()), ("counts", pa.binary()), ("distinct", pa.int64()), ("total", pa.int64())])


def pack_texts(docs: DataFrame, text_col: str = "text", pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``pack, size, rows``: all rows of ``docs`` in packs of so many bytes, or one row each where a row has more.

    The numbers in ``pack`` hold once the result is written.
    """
    at = docs.columns.index(text_col)

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes = np.array([t.as_buffer().size if t.is_valid else 0 for t in batch.column(at)], dtype=np.int64)
            start = 0
            while start < len(batch):
                n = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), pack_bytes, side="right")))
                held = pa.array([_to_bytes(batch.slice(start, n))], pa.binary())
                yield pa.record_batch([pa.array([int(sizes[start : start + n].sum())]), held], names=["size", "rows"])
                start += n

    return docs.mapInArrow(run, "size long, rows binary").select(F.monotonically_increasing_id().alias("pack"), "size", "rows")


def unpack(rows: pa.Scalar) -> pa.RecordBatch:
    """The rows of one pack."""
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def key_ranges(packs: DataFrame, range_bytes: int = RANGE_BYTES) -> int:
    """Into how many ranges the keys of these packs are divided."""
    return 1 + (packs.agg(F.sum("size")).first()[0] or 0) // range_bytes


def parcels(pack: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Questions about sorted 64-bit ``keys``; ``counts`` has one row for each kind of count."""
    part = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = [*starts[1:], len(keys)]
    rows = [(pack, part[s], keys[s:e].tobytes(), narrow(counts[:, s:e])) for s, e in zip(starts, ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PARCEL, strict=True)], schema=_PARCEL)


def add_up(asked: DataFrame) -> DataFrame:
    """Answer parcels with the sums over all packs, in the order of their keys.

    One more row of counts marks keys with a first count above 0, in one pack each.
    ``distinct`` and ``total`` sum up these keys and their first counts.
    """
    return asked.groupBy("part").applyInArrow(_add_up, ANSWER)


def read_answers(answers: pa.Table) -> np.ndarray:
    """The answers to all parcels of one pack, one row for each kind of count and one for the marks."""
    order = np.argsort(answers["part"].to_numpy())
    held = answers["counts"].to_pylist()
    return np.concatenate([widen(held[i]).astype(np.int64) for i in order], axis=1)


def _add_up(asked: pa.Table) -> pa.Table:
    keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in asked["keys"]]
    counts = np.concatenate([widen(c.as_py()) for c in asked["counts"]], axis=1)
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.array([np.bincount(place, weights=row, minlength=len(distinct)) for row in counts]).astype(np.int64)
    holder = np.full(len(distinct), -1)
    seen = np.flatnonzero(counts[0])
    holder[place[seen]] = seen
    marks = np.zeros(len(place), dtype=np.int64)
    marks[holder[holder >= 0]] = 1
    found = np.vstack([sums[:, place], marks])
    ends = np.cumsum([len(k) for k in keys])
    answers = [narrow(part) for part in np.split(found, ends[:-1], axis=1)]
    once = [0] * (len(keys) - 1)
    columns = [asked["pack"], asked["part"], answers, [int(marks.sum()), *once], [int(sums[0].sum()), *once]]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type) for c, f in zip(columns, _ANSWER, strict=True)], schema=_ANSWER)


def narrow(counts: np.ndarray) -> bytes:
    """Rows of whole numbers in as few bytes each as the largest one needs, after the number of rows and of bytes."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([len(counts), kind.itemsize]) + counts.astype(kind).tobytes()


def widen(held: bytes) -> np.ndarray:
    """The rows of numbers that ``narrow`` wrote."""
    return np.frombuffer(held, f"u{held[1]}", offset=2).reshape(held[0], -1)


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()
