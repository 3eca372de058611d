"""Draw the documents that look most like a target collection.

Separators become single spaces, so that one overlapping pattern for each length
finds every run of words where it stands.  The CRC-32 of a run names its bucket.
How much more frequent a bucket is in the target than in the corpus is what its runs
are worth; the documents with the highest worth plus random noise are drawn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize
from termweave.functions.ranking import with_position

#: A-Z become a-z; ASCII characters other than letters and digits become spaces.
PLAIN = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def run_pattern(words: int) -> regex.Pattern:
    """Matches so many whole words in a text whose words are one space apart."""
    return regex.compile(rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * (words - 1) + rb"(?![^ ])")


def run_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
    plain = b" ".join(words)
    found = [crc32(match[0]) for pattern in patterns for match in pattern.finditer(plain, overlapped=True)]
    return len(words), np.array(found, dtype=np.uint32) % np.uint32(buckets)


def read_runs(texts: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """``id, n_words, runs`` of a table ``id, text``; ``runs`` holds the buckets as 16- or 32-bit integers."""
    kind = texts.schema["id"].dataType.simpleString()
    width = _width(buckets)

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in range(1, most_words + 1)]
        for batch in source:
            # One text at a time is a Python string; its runs are held in a few bytes each.
            rows = [run_buckets(text.as_py(), patterns, buckets) for text in batch.column(1)]
            counts, runs = [n for n, _ in rows], [r.astype(width).tobytes() for _, r in rows]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.binary())], names=["id", "n_words", "runs"])

    return texts.mapInArrow(run, f"id {kind}, n_words long, runs binary")


def count_buckets(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket has in all rows; tasks add theirs up before they send them."""

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in source:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_buffer(), dtype=_width(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = runs.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts.collect():
        result[bucket] = n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, one count added to each."""
    size = len(corpus)
    likelier = ((target + 1.0) * (corpus.sum() + size)) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the key and the seed alone; the highest sums are a weighted random draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(unit))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 20,
    most_words: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with ``least_words`` words or more, the given share with the
    highest scores is drawn and ranked from 1, ties by the smaller id; ``rank`` is
    null for others.  Null and empty texts have no features and a weight of 0.
    Repeated rows and null ids stay and are drawn row by row.  Without a target, all
    its counts are 0.  Only ``buckets`` numbers are brought together.
    """
    runs = materialize(read_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), most_words, buckets), "runs")
    wanted = read_runs(target.select(F.lit(None).cast("long").alias("id"), F.col(text_col).alias("text")), most_words, buckets)
    gains = bucket_gains(count_buckets(runs, buckets), count_buckets(wanted, buckets))

    def weigh(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            held = [np.frombuffer(r.as_buffer(), dtype=_width(buckets)) for r in batch.column(2)]
            weights = [int(gains[r].sum()) // len(r) if len(r) else 0 for r in held]
            sizes = pa.array([len(r) for r in held], pa.int64())
            yield pa.record_batch([*batch.columns[:2], sizes, pa.array(weights, pa.int64())], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = materialize(
        runs.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").withColumn(
            "score", F.col("weight") + gumbel_noise(F.col("id"), seed)
        ),
        "scores",
    )
    discard(runs)
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = with_position(eligible.withColumn("order", F.struct((-F.col("score")).alias("first"), F.col("id").alias("then"))), "order")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(others.select(columns))


def _width(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32
