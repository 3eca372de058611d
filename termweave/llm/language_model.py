"""Text probabilities from a weighted backoff automaton over words.

The automaton has one state for each word of the corpus and a root.  An arc from
a state adds the discounted probability of a word that was seen to follow.  A
failure arc leads to the root, which knows every word of the corpus and keeps
some probability for new ones.  Each text is read once from left to right.

No task holds the automaton: packs of texts ask for the arcs and states they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termweave.functions.lineage import discard, materialize
from termweave.llm.packs import PACK_BYTES, PARCEL, RANGE_BYTES, add_up, key_ranges, pack_texts, parcels, read_answers, unpack

END = b"\n"  # no word holds white space
DISCOUNT = 0.75
#: An odd multiplier that tells the first word of a pair from the second.
FIRST = np.uint64(0x1E3779B97F4A7C15)


def token_hashes(text: str | None) -> np.ndarray:
    """The words of a text, A-Z lower-cased, and the end of the text, as 64-bit hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def base_chance(counts: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """Probabilities of single words, with half a count added to each and to one unknown word."""
    return (counts + 0.5) / (tokens + 0.5 * (distinct + 1))


def root_chance(counts: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """The root's probability of words with these counts; 0 is a new word."""
    unseen = DISCOUNT * distinct / max(tokens, 1) if distinct else 1.0
    return np.where(counts > 0, (counts - DISCOUNT) / max(tokens, 1), unseen)


def arc_chance(pairs: np.ndarray, states: np.ndarray, followers: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The probability of a word after another.

    ``pairs`` is how often the two were seen together, ``states`` how often the first
    was seen, ``followers`` how many different words came after it, and ``root`` the
    second's probability at the root, where the failure arc leads.
    """
    seen = np.maximum(pairs - DISCOUNT, 0) + DISCOUNT * followers * root
    return np.where(states > 0, seen / np.maximum(states, 1), root)


def score_texts(
    docs: DataFrame,
    learned: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    pack_bytes: int = PACK_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The model counts all words and all pairs of neighbouring words of the rows where
    ``learned`` is true.  ``score`` is the log10 probability of the whole text,
    ``base_score`` that of single words with half a count added.  A null text counts
    as empty, so its end is its only token.  Repeated rows and null ids stay.  Without
    rows to learn from every word is new.  A text of any length is read whole, by one
    task.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    packs = materialize(pack_texts(rows, pack_bytes=pack_bytes), "packs")
    ranges = key_ranges(packs, range_bytes)

    def ask_pairs(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for pack, held in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts = Pack(held)
                yield parcels(pack, texts.pairs, texts.count(texts.pair_at)[None], ranges)

    def ask_words(held: pa.Table, pairs: pa.Table) -> pa.Table:
        texts = Pack(held["rows"][0])
        # Each pair is marked in one pack, which counts it for its first word.
        _, marks = read_answers(pairs)
        followers = np.bincount(texts.first_of_pairs(), weights=marks, minlength=len(texts.words))
        return pa.Table.from_batches([parcels(held["pack"][0].as_py(), texts.words, np.vstack([texts.count(texts.word_at), followers]), ranges)])

    pairs = materialize(add_up(packs.select("pack", "rows").mapInArrow(ask_pairs, PARCEL)), "pairs")
    asked = packs.groupBy("pack").cogroup(pairs.groupBy("pack")).applyInArrow(ask_words, PARCEL)
    words = materialize(add_up(asked), "words")
    totals = words.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()

    def score(held: pa.Table, answers: pa.Table) -> pa.Table:
        texts, of_words = Pack(held["rows"][0]), answers["of_words"].to_numpy()
        known, followers, _ = read_answers(answers.filter(pa.array(of_words)))[:, texts.word_at]
        together, _ = read_answers(answers.filter(pa.array(~of_words)))[:, texts.pair_at]
        chance = arc_chance(together, np.roll(known, 1), np.roll(followers, 1), root_chance(known, *totals))
        by_text = lambda values: np.add.reduceat(values, texts.starts)
        columns = [np.diff(texts.starts, append=len(known)), by_text((known > 0).astype(np.int64))]
        scores = [by_text(np.log10(base_chance(known, *totals))), by_text(np.log10(chance))]
        return pa.table([texts.ids, *columns, *scores], names=["id", "n_tokens", "n_known", "base_score", "score"])

    answers = words.select("pack", "part", "counts", F.lit(True).alias("of_words")).union(
        pairs.select("pack", "part", "counts", F.lit(False).alias("of_words"))
    )
    scored = materialize(
        packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
            score, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
        ),
        "scores",
    )
    discard(packs, pairs, words)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )


class Pack:
    """The words of one pack of texts, and the pairs of neighbours.

    ``words`` and ``pairs`` are distinct keys in order; ``word_at`` and ``pair_at``
    say which of them stands at each token.  Every text ends with the same token,
    which also comes before the first word of a text.
    """

    def __init__(self, rows: pa.Scalar) -> None:
        self.ids, texts, learned = unpack(rows).columns
        tokens = [token_hashes(text.as_py()) for text in texts]
        sizes = [len(t) for t in tokens]
        self.starts = np.cumsum(sizes) - sizes
        self.learned = np.repeat(learned.to_numpy(zero_copy_only=False), sizes)
        self._second = np.concatenate(tokens)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._second, return_inverse=True)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.roll(self._second, 1) * FIRST + self._second, return_inverse=True)

    words = property(lambda self: self._words[0])
    word_at = property(lambda self: self._words[1])
    pairs = property(lambda self: self._pairs[0])
    pair_at = property(lambda self: self._pairs[1])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How often each key stands in texts to learn from."""
        return np.bincount(places[self.learned], minlength=int(places.max()) + 1)

    def first_of_pairs(self) -> np.ndarray:
        """Which word each pair begins with."""
        first = np.empty(len(self.pairs), dtype=np.int64)
        first[self.pair_at] = np.roll(self.word_at, 1)
        return first
