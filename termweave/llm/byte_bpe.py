"""Byte-level BPE over whole corpora: every distinct word is encoded once.

The words of all documents are brought together, each is merged into tokens, and
the tokens return to the places where the word stood.  The codes of the most
widespread words go to every executor in one table of bounded size; the other
words travel with their positions and are joined by Spark.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termweave.functions.lineage import materialize

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HASH_SEED = 42
#: Rows that a worker turns into tokens, or back into text, at a time.
SLICE_ROWS = 500
#: Words whose codes every executor holds: about 16 bytes each.
RESIDENT_WORDS = 5_000_000
#: Words whose place in that table each worker remembers: about 150 bytes each.
REMEMBERED_WORDS = 200_000


@dataclass
class Vocabulary:
    """The bytes of each token, by rank, and the pattern that cuts a text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    _encoding: tiktoken.Encoding | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern, "_encoding": None}

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one word, which isn't cut any further."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding.encode_ordinary(word)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a rank file: a token in Base64 and its rank on each line.

    The path may default to ``byte_bpe_multi_50k.tiktoken`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@cache
def splitter(pattern: str) -> re.Pattern[str]:
    """Compile a split pattern for the standard library, which takes half the time of ``regex``.

    That library doesn't know classes like ``\\p{L}``, so their characters are written out, as ``regex`` has them.
    """
    characters = "".join(map(chr, range(sys.maxunicode + 1)))

    def ranges(name: re.Match[str]) -> str:
        return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run in regex.findall(f"{name[0]}+", characters))

    known = r"\\p\{\w+\}|\\s"
    inside = re.sub(r"\[[^\]]*\]", lambda group: re.sub(known, ranges, group[0]), pattern)
    return re.compile(re.sub(known + r"|\\S", lambda name: f"[{ranges(name)}]", inside))


@dataclass
class ResidentCodes:
    """Codes of many words in four flat arrays, found by the word's hash."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    places: dict[str, int] = field(default_factory=dict)

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word's codes, and whether it has any here."""
        at = np.fromiter(map(self.places.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        new = np.flatnonzero(at < 0)
        if len(new) and len(self.hashes):
            others = [words[i] for i in new.tolist()]
            wanted = np.fromiter((xxh64_intdigest(w, HASH_SEED) for w in others), dtype=np.uint64, count=len(others))
            near = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            at[new] = np.where(self.hashes[near] == wanted, near, -1)
            room = max(0, REMEMBERED_WORDS - len(self.places))
            self.places.update(zip(others[:room], at[new[:room]].tolist(), strict=True))
        return at, at >= 0

    def join(self, at: np.ndarray) -> np.ndarray:
        """The tokens of the words at these places, one after the other."""
        sizes = self.sizes[at].astype(np.int64)
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.tokens[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(total)]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", resident_words: int = RESIDENT_WORDS
) -> DataFrame:
    """``id_col, token_ids`` of every row: the ids as little-endian 32-bit integers.

    The ids are those that the ``tiktoken`` library gives without special
    tokens.  Null and empty texts have no tokens.  Repeated rows and null ids
    stay; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    words = texts.select("text").mapInArrow(lambda b: _distinct_words(b, vocabulary.pattern), "word string")
    codes = materialize(
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("spread"))
        .mapInArrow(lambda b: _encode_words(b, vocabulary), "word string, spread long, codes binary"),
        "codes",
    )
    total = codes.count()
    resident, rest = codes, None
    if total > resident_words:
        # The widest spread words stay within the bound; a count per power of two decides.
        sizes = {r["p"]: r["n"] for r in codes.groupBy(F.floor(F.log2("spread")).alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
        least = max(sizes) + 1
        while (total_kept := sum(n for p, n in sizes.items() if p >= least - 1)) <= resident_words and total_kept < total:
            least -= 1
        resident, rest = codes.where(F.col("spread") >= 2**least), codes.where(F.col("spread") < 2**least)
    table = docs.sparkSession.sparkContext.broadcast(_resident(resident, vocabulary))
    if rest is None:
        run = lambda b: _assemble(b, vocabulary.pattern, table.value)
        return texts.mapInArrow(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)

    # Other words: out with their positions, joined to their codes, and back to their text.
    keyed = texts.withColumn("key", F.md5("text"))
    places = keyed.select("key", "text").mapInArrow(
        lambda b: _other_words(b, vocabulary.pattern, table.value), "key string, place int, word string"
    )
    found = (
        places.distinct()
        .join(rest.select("word", "codes"), "word")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "codes"))).alias("others"))
    )
    joined = keyed.join(found, F.col("key") == F.col("_key"), "left").select("id", "text", "others.place", "others.codes")
    run = lambda b: _assemble(b, vocabulary.pattern, table.value)
    return joined.mapInArrow(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes of the tokens in ``tokens_col``, looked up in the token table."""
    token_bytes = {rank: token for token, rank in vocabulary.ranks.items()}

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            ids = batch.column(batch.schema.get_field_index(tokens_col)).to_pylist()
            texts = [b"".join(map(token_bytes.__getitem__, np.frombuffer(i or b"", dtype="<u4").tolist())) for i in ids]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")


def slices(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that little is held besides the batch that Spark sent."""
    for batch in source:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _distinct_words(source: Iterable[pa.RecordBatch], pattern: str) -> Iterator[pa.RecordBatch]:
    """The distinct words of a task's documents, let go whenever they are many."""
    split, held = splitter(pattern), set()
    for batch in source:
        for text in batch.column(0):
            held.update(split.findall(text.as_py()))
            if len(held) > 200_000:
                yield pa.record_batch([pa.array(list(held), pa.string())], names=["word"])
                held = set()
    yield pa.record_batch([pa.array(list(held), pa.string())], names=["word"])


def _encode_words(source: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in source:
        codes = [np.array(vocabulary.encode_word(w.as_py()), dtype="<u4").tobytes() for w in batch.column(0)]
        yield pa.record_batch([*batch.columns, pa.array(codes, pa.binary())], names=["word", "spread", "codes"])


def _resident(codes: DataFrame, vocabulary: Vocabulary) -> ResidentCodes:
    """Bring at most the bounded number of words together, as compact arrays."""
    narrow = np.uint16 if max(vocabulary.ranks.values(), default=0) < 1 << 16 else np.uint32
    hashes, sizes, tokens = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(0, narrow)]
    for batch in codes.select(F.xxhash64("word").alias("hash"), "codes").toArrow().to_batches():
        packed = batch.column(1).cast(pa.large_binary())
        ends = np.frombuffer(packed.buffers()[1], dtype=np.int64)[packed.offset : packed.offset + len(packed) + 1]
        hashes.append(batch.column(0).to_numpy().view(np.uint64))
        sizes.append((np.diff(ends) // 4).astype(np.uint32))
        tokens.append(np.frombuffer(packed.buffers()[2], dtype="<u4", count=ends[-1] // 4)[ends[0] // 4 :].astype(narrow))
    all_hashes, all_sizes = np.concatenate(hashes), np.concatenate(sizes)
    starts = np.cumsum(all_sizes, dtype=np.int64) - all_sizes
    order = np.argsort(all_hashes)
    return ResidentCodes(all_hashes[order], starts[order].astype(np.uint32), all_sizes[order], np.concatenate(tokens))


def _other_words(source: Iterable[pa.RecordBatch], pattern: str, table: ResidentCodes) -> Iterator[pa.RecordBatch]:
    split = splitter(pattern)
    for batch in source:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = split.findall(text)
            places = np.flatnonzero(~table.find(words)[1])
            others = [words[p] for p in places]
            yield pa.record_batch(
                [pa.array([key] * len(others), pa.string()), pa.array(places, pa.int32()), pa.array(others, pa.string())],
                names=["key", "place", "word"],
            )


def _assemble(source: Iterable[pa.RecordBatch], pattern: str, table: ResidentCodes) -> Iterator[pa.RecordBatch]:
    """Put the codes of each document's words in their order."""
    split = splitter(pattern)
    for batch in slices(source):
        others = zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True) if batch.num_columns > 2 else [(None, None)] * len(batch)
        encoded = []
        for text, (places, codes) in zip(batch.column(1), others, strict=True):
            at, _ = table.find(split.findall(text.as_py()))
            pieces, done = [], 0
            for place, code in zip(places or (), codes or (), strict=True):
                pieces += [table.join(at[done:place]).astype("<u4").tobytes(), code]
                done = place + 1
            pieces.append(table.join(at[done:]).astype("<u4").tobytes() if done < len(at) else b"")
            encoded.append(b"".join(pieces))
        yield pa.record_batch([batch.column(0), pa.array(encoded, pa.binary())], names=["id", "token_ids"])
