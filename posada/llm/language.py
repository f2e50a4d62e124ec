"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams (one to three bytes of its lower-cased
text), weighted by log frequency and inverse document frequency and scaled to unit
length.  Each language is described by a few centroids, found by spherical k-means on
texts known to be in it, so that different kinds of text in one language need not share
one mean.  The nearest centroid by cosine names the language; a text too far from all
centroids can be rejected.

Cases: a null text, or one without a letter, is ``und`` with score 0; repeated rows are
judged one by one; without training texts every text is ``und``; an empty table gives an
empty result; other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.text import Texts, blocks

BITS = 12
DIMENSIONS = 1 << BITS
CLUSTERS = 4
SAMPLE_PER_LANGUAGE = 2_000
MIN_COSINE = 0.2
UNKNOWN = "und"
_ROWS = 512


def ngram_counts(texts: Texts) -> np.ndarray:
    """One row per text: how often each n-gram bucket occurs."""
    data, n = texts.data.astype(np.uint32), len(texts)
    cell = np.repeat(np.arange(n, dtype=np.int64), np.diff(texts.offsets))
    counts = np.zeros(n * DIMENSIONS, np.int64)
    value = data
    for width in (1, 2, 3):
        if width > 1:
            value = (value[:-1] << np.uint32(8)) | data[width - 1:]
        if not len(value):
            break
        bucket = ((value + np.uint32(width << 24)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        whole = cell[:len(value)] == cell[width - 1:]
        counts += np.bincount((cell[:len(value)] * DIMENSIONS + bucket)[whole],
                              minlength=len(counts))
    return counts.reshape(n, DIMENSIONS)


def _counted(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Count the n-grams of a column, some hundred texts at a time."""
    lowered = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    for start in range(0, len(lowered), _ROWS):
        for first, end, texts in blocks(lowered.slice(start, _ROWS)):
            yield start + first, start + end, ngram_counts(texts)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; all zero for an empty text."""
    weights = np.log1p(counts).astype(np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, total = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for first, end, counts in _counted(batch.column("text")):
            found += (counts > 0).sum(axis=0)
            total += end - first
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, DIMENSIONS),
                                      "n": np.concatenate(([total], found))})


def spherical_means(points: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Cluster unit vectors by cosine; starts from points far from those chosen before."""
    chosen = [0]
    nearest = points @ points[0]
    for _ in range(min(clusters, len(points)) - 1):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    centers = points[chosen]
    for _ in range(rounds):
        label = (points @ centers.T).argmax(axis=1)
        sums = np.stack([points[label == k].sum(axis=0) if (label == k).any() else centers[k]
                         for k in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centers


class LanguageModel:
    """Centroids of each language and the n-gram weights they were made with."""

    def __init__(self, idf: np.ndarray, languages: list[str], centers: np.ndarray) -> None:
        self.idf, self.languages, self.centers = idf, languages, centers

    def predict(self, text: Column, min_cosine: float = MIN_COSINE) -> Column:
        """A struct of the nearest ``language``, its ``score`` (cosine, 0 to 1) and
        ``rejected``: the text has no letter or lies below ``min_cosine``."""
        idf, languages, centers = self.idf, np.array([*self.languages, UNKNOWN], object), self.centers

        @F.arrow_udf("struct<language:string,score:double,rejected:boolean>")
        def nearest(column: pa.Array) -> pa.Array:
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)
            lettered = lettered.to_numpy(zero_copy_only=False)
            best, score = np.full(len(column), -1), np.zeros(len(column))
            for first, end, counts in _counted(column) if len(centers) else ():
                cosine = vectors(counts, idf) @ centers.T
                best[first:end] = cosine.argmax(axis=1)
                score[first:end] = cosine.max(axis=1).clip(0, 1)
            best[~lettered], score[~lettered] = -1, 0
            return pa.StructArray.from_arrays(
                [pa.array(languages[best], pa.string()), pa.array(score),
                 pa.array((best < 0) | (score < min_cosine))], ["language", "score", "rejected"])

        return nearest(text)


def fit_languages(labelled: DataFrame, clusters: int = CLUSTERS,
                  sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``; rows with a null in either are ignored.

    Document frequencies are counted over all rows.  The centroids are fitted on about
    ``sample_per_language`` distinct texts of each language, chosen by a hash of the text,
    and each language is fitted in a task of its own; only the centroids reach the driver.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = dict(labelled.select("text").mapInArrow(_document_frequencies, "bucket long, n long")
                 .groupBy("bucket").agg(F.sum("n")).collect())
    total = found.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([found.get(k, 0) for k in range(DIMENSIONS)])))
    idf = (idf + 1).astype(np.float32)

    hashed = F.xxhash64("text")
    sizes = (labelled.select("lang", hashed.alias("hash")).distinct()
             .groupBy("lang").agg(F.count("*").alias("texts")))
    draw = F.pmod(hashed, F.lit(1 << 30)) / (1 << 30)
    sample = (labelled.join(F.broadcast(sizes), "lang")
              .where(draw * F.col("texts") < sample_per_language)
              .select("lang", "text").distinct())

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate([vectors(c, idf) for _, _, c in _counted(pa.array(rows["text"]))])
        centers = spherical_means(points, clusters)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "center": list(centers.astype(np.float32))})

    fitted = sorted(map(tuple, sample.groupBy("lang")
                        .applyInPandas(fit, "lang string, center array<float>").collect()))
    return LanguageModel(idf, [lang for lang, _ in fitted],
                         np.array([c for _, c in fitted], np.float32).reshape(-1, DIMENSIONS))
