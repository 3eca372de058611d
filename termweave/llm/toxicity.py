"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models discount what they counted and fall back, for the mass this frees,
to continuation counts that they share.  The discount is what chance may give an
expression that is equally common in both kinds of text.  Rare and neutral
expressions are therefore as likely under either model and decide nothing.
Counts are numbers of documents, so one that repeats itself counts once.

A word that few documents hold falls back to its stem first, so that a slur also
counts under an ending that was never seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import materialize, temporary_tables

WORD = re.compile(r"\w+")
#: Standard deviations above the expected count that chance may explain.
CHANCE = 3.0
LEAST_COUNT = 4
#: A stem is a word's first letters and a star, which no word holds.
STEM = 4
#: A word in fewer documents than this is judged by its stem, and a pair of words by its second word:
#: the copies of one toxic document would make all their pairs look toxic.
WELL_KNOWN = 30
#: Likelihoods are compared over passages of this many words, so that length hides nothing.
PASSAGE = 64
#: This share of the ordinary texts shows what evidence is usual without toxicity.
ORDINARY = 0.9


def stem(word: str) -> str:
    return word[:STEM] + "*"


@dataclass
class ToxicityModel:
    """Log ratios of the toxic to the ordinary model, and how they map to a score.

    Word 0 stands for all words whose stem is unknown too.  A pair of words that was seen has its
    own ratio; any other pair has the sum of ``after[first]`` and ``alone[second]``.
    """

    words: dict[str, int]
    alone: np.ndarray
    after: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, text: str | None) -> float:
        """The highest mean log ratio of any passage; 0 for a text without words."""
        found = WORD.findall((text or "").lower())
        if not found:
            return 0.0
        known = self.words
        ids = np.fromiter((known.get(w) or known.get(stem(w), 0) for w in found), dtype=np.int64, count=len(found))
        ratios = self.alone[ids].copy()
        keys = ids[:-1] * len(self.alone) + ids[1:]
        at = np.searchsorted(self.pairs, keys)
        seen = self.pairs[np.minimum(at, len(self.pairs) - 1)] == keys
        ratios[1:] = np.where(seen, self.pair_ratios[np.minimum(at, len(self.pairs) - 1)], ratios[1:] + self.after[ids[:-1]])
        sums = np.concatenate(([0.0], np.cumsum(ratios)))
        size = min(PASSAGE, len(found))
        return float((sums[size:] - sums[:-size]).max() / PASSAGE)

    def score(self, text: str | None) -> float:
        """From 0 (ordinary) to 1 (toxic)."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.offset, -50, 50))))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000) -> ToxicityModel:
    """Fit both models on at most ``sample_rows`` labelled documents (label 0 or 1).

    The sample is drawn by a hash of the text.  Rows with a null label are left
    out, and equal texts count once.  If either class is missing, the model
    scores every text as 0.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic")
    )
    digests = rows.select(F.xxhash64("text").alias("digest")).distinct().orderBy(F.xxhash64("digest")).limit(sample_rows)
    sample = (
        rows.join(F.broadcast(digests), F.xxhash64("text") == F.col("digest"))
        .groupBy("digest")
        .agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    # The sample bounds the counts: an expression stays if LEAST_COUNT of its documents hold it.
    with temporary_tables():
        counts = materialize(
            sample.mapInArrow(_expressions, "first string, second string, toxic int")
            .groupBy("first", "second")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")),
            "expressions",
        )
        frequent = F.col("n") >= LEAST_COUNT
        totals = counts.groupBy("first").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(frequent)
        model = _estimate(counts.where(frequent).toPandas(), totals.toPandas())
    evidence = sample.mapInArrow(lambda b: _evidence(b, model), "evidence double, toxic int").toPandas()
    if evidence["toxic"].nunique() < 2:
        model.slope, model.offset = 0.0, -50.0
    else:
        values, labels = evidence["evidence"].to_numpy(), evidence["toxic"].to_numpy()
        # Labels may be wrong.  One that says toxic where the text shows no more than most ordinary
        # texts do would only flatten the curve.
        clear = (labels == 0) | (values > np.quantile(values[labels == 0], ORDINARY))
        model.slope, model.offset = _logistic(values[clear], labels[clear])
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` of every row, from 0 to 1; null and empty texts have the score of no evidence."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            scores = pa.array([model.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.record_batch([batch.column(0), scores], names=["id", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([model.score(text.as_py()) < threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _expressions(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and stems (as second word after a null) and word pairs of each document."""
    for batch in source:
        for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            words = WORD.findall(text.lower())
            found = list({(None, w) for w in words} | {(None, stem(w)) for w in words} | set(zip(words, words[1:])))
            if found:
                first, second = zip(*found, strict=True)
                yield pa.record_batch(
                    [pa.array(first, pa.string()), pa.array(second, pa.string()), pa.array([toxic] * len(found), pa.int32())],
                    names=["first", "second", "toxic"],
                )


def _evidence(source: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in source:
        values = pa.array([model.evidence(text.as_py()) for text in batch.column(1)], pa.float64())
        yield pa.record_batch([values, batch.column(2)], names=["evidence", "toxic"])


def _estimate(counts: pd.DataFrame, totals: pd.DataFrame) -> ToxicityModel:
    """Both models' smoothed probabilities, kept as the logarithm of their ratio."""
    single, pair = counts[counts["first"].isna()], counts[counts["first"].notna()]
    words = {w: i for i, w in enumerate(sorted(single["second"]), start=1)}
    size = len(words) + 1
    at = single["second"].map(words).to_numpy(dtype=np.int64)
    known = pair["first"].isin(words) & pair["second"].isin(words) & (pair["n"] >= WELL_KNOWN)
    first = pair.loc[known, "first"].map(words).to_numpy(dtype=np.int64)
    second = pair.loc[known, "second"].map(words).to_numpy(dtype=np.int64)
    totals = totals[totals["first"].isin(words)]
    context = totals["first"].map(words).to_numpy(dtype=np.int64)
    # Shared by both models: after how many different words a word was seen.
    shared = np.bincount(second, minlength=size) + 1.0
    shared /= shared.sum()

    logs_alone, logs_after, logs_pair = [], [], []
    for toxic in (True, False):
        count = lambda rows: (rows["toxic"] if toxic else rows["n"] - rows["toxic"]).to_numpy(dtype=float)
        share = count(single).sum() / max(1, single["n"].sum())
        seen, kept = np.zeros(size), np.zeros(size)
        seen[at] = count(single)
        kept[at] = _discounted(count(single), single["n"].to_numpy() * share)
        freed = seen.sum() - kept.sum() + 1
        alone = (kept + freed * shared) / (seen.sum() + 1)
        pairs = count(pair[known])
        kept_pairs = _discounted(pairs, pair.loc[known, "n"].to_numpy() * share)
        total = np.ones(size)
        total[context] += count(totals)
        after = (total - np.bincount(first, kept_pairs, size)) / total
        logs_alone.append(np.log(alone))
        logs_after.append(np.log(after))
        logs_pair.append(np.log(kept_pairs / total[first] + after[first] * alone[second]))
    number = np.zeros(size)
    number[at] = single["n"]
    stems = np.array([0] + [words.get(stem(w), 0) for w in sorted(single["second"])])
    alone = logs_alone[0] - logs_alone[1]
    alone = np.where((number < WELL_KNOWN) & (alone < alone[stems]), alone[stems], alone)
    keys = first * size + second
    order = np.argsort(keys)
    ratios = logs_pair[0] - logs_pair[1]
    return ToxicityModel(
        words,
        alone,
        logs_after[0] - logs_after[1],
        np.append(keys[order], np.iinfo(np.int64).max),
        np.append(ratios[order], 0.0),
    )


def _discounted(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """What is left of the counts without what chance explains."""
    return np.maximum(counts - expected - CHANCE * np.sqrt(expected) - 1, 0.0)


def _logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull to zero."""
    scale = values.std() or 1.0
    inputs = np.stack([values / scale, np.ones(len(values))], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (labels - chance) - 0.01 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0] / scale), float(weights[1])
