"""Quality filter: rule figures of each text, and how much it reads like trusted text.

The score is a log-likelihood ratio between two multinomials over hashed byte
trigrams, one fitted on trusted documents and one on the whole corpus, divided by the
number of trigrams so that long and short texts compare.  Prose that is common in the
corpus scores about 0 and text that trusted documents hardly contain (symbol noise,
shouting, tables of separators) far below.  One fixed threshold decides every document,
so a text gets the same verdict on each run and in any partitioning.

Cases: a null text counts as empty; a text without words fails the base rule; repeated
rows are judged one by one; an empty table gives an empty result; other columns of the
table are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.text import IS_SPACE, Texts, blocks, mix

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
TRUSTED_LIMIT = 20_000
MIN_SCORE = -0.08
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, score double")


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram and the text it lies in."""
    data = texts.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    bucket = (value * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    whole = text[:-2] == text[2:]
    return bucket[whole].astype(np.int64), text[:-2][whole]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        chosen = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for first, end, texts in blocks(batch.column("text")):
            bucket, text = trigrams(texts)
            corpus += np.bincount(bucket, minlength=BUCKETS)
            trusted += np.bincount(bucket[chosen[first:end][text]], minlength=BUCKETS)
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_pydict(
        {"bucket": used, "corpus": corpus[used], "trusted": trusted[used]})


def trigram_ratios(docs: DataFrame, trusted_ids: DataFrame,
                   trusted_limit: int = TRUSTED_LIMIT) -> np.ndarray:
    """Log ratio of each trigram bucket's share in trusted text to its share in the corpus.

    ``docs`` has ``doc_id`` and ``text``, ``trusted_ids`` a column ``doc_id``.  The
    corpus counts cover every document.  Of the trusted documents at most
    ``trusted_limit``, chosen by a hash of their id, are learned from, which bounds the
    id table that goes to all tasks.  The result has one number per bucket.
    """
    chosen = (trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_limit)
              .withColumn("trusted", F.lit(True)))
    marked = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    counts = (marked.mapInArrow(_count_trigrams, "bucket long, corpus long, trusted long")
              .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect())
    corpus, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_corpus, in_trusted in counts:
        corpus[bucket], trusted[bucket] = in_corpus, in_trusted
    if not trusted.any():
        return np.zeros(BUCKETS)
    share = lambda counts: (counts + 1) / (counts.sum() + BUCKETS)
    return np.log(share(trusted)) - np.log(share(corpus))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return later, shared


def measure(texts: Texts, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    n, data = len(texts), texts.data
    count = lambda where: np.bincount(where, minlength=n)[:n]
    starts, ends = texts.words()
    of_word = texts.of(starts)
    letters = np.flatnonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80))

    line_starts, line_ends = texts.runs(data != 10)
    words_before = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    with_word = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    of_line = texts.of(line_starts)
    salt = lambda where: mix(where.astype(np.uint64) + np.uint64(1))
    later, _ = _repeats(texts.hashes(line_starts, line_ends) ^ salt(of_line))

    words = texts.hashes(starts, ends)
    repeated = np.zeros(len(words), bool)
    if len(words) >= 3:
        windows = mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:])
        at = np.flatnonzero(of_word[:-2] == of_word[2:])
        _, shared = _repeats(windows[at] ^ salt(of_word[at]))
        for k in range(3):
            repeated[at[shared] + k] = True

    bucket, text = trigrams(texts)
    total = np.bincount(text, weights=ratios[bucket], minlength=n)[:n]
    return {"n_words": count(of_word), "word_chars": count(texts.of(letters)),
            "n_symbols": count(texts.of(np.flatnonzero(SYMBOLS[data]))),
            "n_dup_lines": count(of_line[later]), "n_repeat_words": count(of_word[repeated]),
            "score": total / np.maximum(count(text), 1)}


def with_quality(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a struct column ``quality`` with the figures, ``base_failed`` and ``kept``.

    A document fails the base rule with fewer than 50 words, or when more than half of
    its words lie in three-word windows that occur again in it.  It is kept if it passes
    and its score is at least ``min_score``.  A column already named ``quality`` is replaced.
    """
    @F.arrow_udf(f"struct<{MEASURES.replace(' long', ':long').replace(' double', ':double')}>")
    def judged(column: pa.Array) -> pa.Array:
        parts = [measure(texts, ratios) for _, _, texts in blocks(column)]
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[k] for p in parts]) if parts else [],
                      pa.float64() if k == "score" else pa.int64()) for k in names], names)

    figures = F.col("quality")
    failed = (figures.n_words < 50) | (100 * figures.n_repeat_words > 50 * figures.n_words)
    return (docs.withColumn("quality", judged(F.col("text")))
            .withColumn("quality", figures.withField("base_failed", failed)
                        .withField("kept", ~failed & (figures.score >= min_score))))
