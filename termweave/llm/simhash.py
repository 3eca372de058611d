"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in two bits at most agree, but for one bit, in one
of their 32-bit halves.  Each half is indexed under the 32 values that leave out
one bit, so an equality join finds every such pair, and the whole fingerprints
are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termweave.functions.lineage import discard, materialize
from termweave.llm.common import keep_listed, partitions
from termweave.llm.components import component_roots

HASH_SEED = 42
CHUNK = 1 << 16
#: Index entries with more fingerprints than this are searched by the second index.
ENTRY_PAIRS = 32


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased, words end at ASCII white space, and a repeated shingle
    counts each time.  A text shorter than a shingle is one; no words give 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(0, len(found) - words) + 1
    spans = zip(starts[:last].tolist(), (ends[min(words, len(found)) - 1 :] - 1).tolist(), strict=True)
    ones = np.zeros(64, dtype=np.int64)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=last)
    for at in range(0, last, CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def add_fingerprint(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id, digest, fp`` of every document; ``digest`` tells its text from others."""
    schema = pa.schema([("id", pa.int64()), ("digest", pa.int64()), ("fp", pa.int64())])

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            prints = [fingerprint(t.as_py(), words) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], schema=schema)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, digest long, fp long")


def text_digest(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col, fingerprint, component_id, kept, text_digest``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits (0
    to 2) or fewer; ``component_id`` is the smallest id reachable over links.
    The fingerprint is 16 hex digits.  Null and blank texts have fingerprint
    zero and link like any other.  Rows with a null id take part in links but
    name no component, unless all of a component are null.  Repeated rows stay.
    ``kept`` marks the document with that smallest id; of rows that share it, the
    text with the smallest digest.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = materialize(add_fingerprint(docs, id_col, text_col, words), "prints")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    smallest = prints.groupBy("fp").agg(F.min(first).alias("least"))
    roots = component_roots(linked_fingerprints(smallest.select("fp"), max_bits))
    named = smallest.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    named = named.select("root", F.col("fp").alias("_fp"), "least")
    components = named.groupBy(F.col("root").alias("_root")).agg(F.min("least").alias("first"))
    named = named.join(components, F.col("root") == F.col("_root")).select("_fp", "first")
    kept = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    return prints.join(named, F.col("fp") == F.col("_fp")).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        kept.alias("kept"),
        F.col("digest").alias("text_digest"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group that ``near_duplicates`` finds, with all its columns."""
    kept = near_duplicates(docs, id_col, text_col, words, max_bits).where("kept")
    return keep_listed(docs, kept, id_col, "text_digest", text_digest(text_col))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a, b`` that link all distinct fingerprints ``fp`` up to ``max_bits`` apart.

    An index entry of two fingerprints is a pair already.  Entries of up to
    ``ENTRY_PAIRS`` are compared pair by pair.  Fingerprints of larger entries,
    as a large family of near copies makes them, are looked up under every value
    that leaves out two of the 64 bits: at most four share one, all of them two
    bits apart at most.  So no link is lost and no large entry is paired up.
    """
    # Each fingerprint becomes 64 entries, so few rows already fill many tasks.  Dealing by
    # a hash of its own makes Spark do so even where rows are dealt by ``fp`` already.
    index = prints.repartition(partitions(prints), F.xxhash64("fp")).select("fp", F.explode(_half_variants("fp")).alias("entry"))
    entries = materialize(
        index.groupBy("entry").agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"),
        "entries",
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = entries.where("n = 2").select("a", "b").where(close).distinct()

    crowded = entries.where("n > 2").select(F.col("entry").alias("_entry"), "n")
    members = materialize(index.join(crowded, F.col("entry") == F.col("_entry")).select("entry", "fp", "n"), "members")
    small = members.where(F.col("n") <= ENTRY_PAIRS)
    some = (
        small.select("entry", F.col("fp").alias("a"))
        .join(small.select(F.col("entry").alias("_entry"), F.col("fp").alias("b")), F.col("entry") == F.col("_entry"))
        .where((F.col("a") < F.col("b")) & close)
        .select("a", "b")
        .distinct()
    )
    family = members.where(F.col("n") > ENTRY_PAIRS).select("fp").distinct().repartition(partitions(prints), F.xxhash64("fp"))
    first = family.select("fp", F.explode(F.sequence(F.lit(0), F.lit(62))).alias("i"))
    both = first.select("fp", "i", F.explode(F.sequence(F.col("i") + 1, F.lit(63))).alias("j"))
    masked = F.expr("fp & ~(shiftleft(1L, i) | shiftleft(1L, j))")
    quads = both.groupBy("i", "j", masked.alias("rest")).agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    stars = quads.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where(close & F.expr("a <> b")).distinct()
    links = materialize(pairs.union(some).union(stars).distinct(), "pairs")
    discard(entries, members)
    return links


def _half_variants(fp: str) -> Column:
    """64 index entries: half, left-out bit and the other 31 bits, in one integer."""
    return F.expr(
        f"transform(sequence(0, 63), i -> shiftleft(cast(i as bigint), 32) | "
        f"(if(i < 32, {fp} & 4294967295, shiftrightunsigned({fp}, 32)) & ~shiftleft(1L, i % 32)))"
    )
