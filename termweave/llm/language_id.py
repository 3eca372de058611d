"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed one- to three-letter sequences, weighted by
TF-IDF and normalised.  The labelled vectors of each language are clustered, and
a text gets the language of the centroid with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
CHUNK = 1 << 18
#: Odd multipliers that spread letter sequences over the buckets.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode character is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_counts(text: str | None) -> np.ndarray | None:
    """Counts of letter sequences by bucket, or None for a text without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return None
    codes = np.concatenate(([0, 0], np.where(is_letter, codes, 0), [0])).astype(np.uint64)
    counts = np.zeros(BUCKETS, dtype=np.float32)
    for start in range(0, len(codes) - 2, CHUNK):
        part = codes[start : start + CHUNK + 2]
        last, sums = part[2:], np.zeros(len(part) - 2, dtype=np.uint64)
        for back in range(3):
            sums = sums + part[2 - back : len(part) - back] * SPREAD[back]
            used = (sums ^ (sums >> np.uint64(29))) * SPREAD[0] >> np.uint64(52)
            counts += np.bincount(used[(last > 0) | (back == 2)].astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Unit centroids, the language of each, and the lowest cosine usual for it."""

    languages: list[str]
    rarity: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.rarity
        return weighted / (np.linalg.norm(weighted) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the cosine from 0 to 1, and whether the text is as close as usual."""
        counts = letter_counts(text)
        if counts is None or not self.languages:
            return "und", 0.0, False
        cosines = self.centroids @ self.vector(counts)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= self.usual[best])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", clusters: int = 4, sample_rows: int = 4000) -> LanguageModel:
    """Cluster a sample of at most ``sample_rows`` labelled texts, spread evenly over the languages.

    The sample is drawn by a hash of the text, and equal texts of a language count
    once.  Rows with a null language and texts without letters are left out.
    Without any, every text is ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = draw(rows, sample_rows)
    found = [(r["lang"], np.frombuffer(r["counts"], dtype=np.float32)) for r in sample.mapInArrow(_count, "lang string, counts binary").collect()]
    if not found:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((0, BUCKETS)), np.zeros(0))
    found.sort(key=lambda row: (row[0], row[1].tobytes()))
    holding = sum((counts > 0).astype(float) for _, counts in found)
    model = LanguageModel([], np.log((1 + len(found)) / (1 + holding)) + 0.1, np.zeros((0, BUCKETS)), np.zeros(0))
    centroids, usual = [], []
    for lang in sorted({lang for lang, _ in found}):
        vectors = np.stack([model.vector(counts) for other, counts in found if other == lang])
        centres = _cluster(vectors, clusters)
        cosines = vectors @ centres.T
        for k in range(len(centres)):
            own = cosines[cosines.argmax(axis=1) == k, k]
            model.languages.append(lang)
            centroids.append(centres[k])
            usual.append(own.mean() - 4 * own.std() if len(own) else 1.0)
    model.centroids, model.usual = np.array(centroids), np.array(usual)
    return model


def draw(rows: DataFrame, sample_rows: int) -> DataFrame:
    """``lang, text`` of different texts: ``sample_rows`` at most, or one for each language if these are more."""
    rows = rows.withColumn("digest", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in rows.select("lang", "digest").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    each = max(1, sample_rows // max(len(sizes), 1))
    wanted = rows.sparkSession.createDataFrame([(lang, each / n) for lang, n in sizes.items()], "_lang string, share double")
    drawn = F.pmod("digest", F.lit(1_000_000)) < F.col("share") * 1_000_000
    texts = rows.join(F.broadcast(wanted), (F.col("lang") == F.col("_lang")) & drawn).groupBy("lang", "digest").agg(F.max("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    return texts.withColumn("place", place).where(F.col("place") <= each).select("lang", "text")


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, usual`` of every row.

    ``lang_pred`` is ``und`` where the text is null or has no letter.  ``score``
    is the cosine to the nearest centroid.  ``usual`` is false for a text that
    lies much farther from it than the texts it was made of: reject those where
    other languages may occur.  Of equally near centroids the first in order of
    language wins.  Repeated rows and null ids stay.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([row[i] for row in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([batch.column(0), *columns], names=["id", "lang_pred", "score", "usual"])

    schema = f"id {kind}, lang_pred string, score double, usual boolean"
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _count(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if (counts := letter_counts(text)) is not None:
                yield pa.record_batch([pa.array([lang]), pa.array([counts.tobytes()])], names=["lang", "counts"])


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids by spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres
