"""The corpus pipeline's step that drops near duplicates."""

import corpus_pipeline
from tests.llm.rows import edited, prose


def test_dropping_near_duplicates_keeps_columns_and_null_ids(spark):
    one, other, third = prose(80, 1), prose(80, 2), prose(80, 3)
    docs = spark.createDataFrame([(1, one, "a"), (2, one, "b"), (3, other, "c"), (3, other, "c"), (None, third, "d")],
                                 "doc_id long, text string, key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.key) for r in kept.collect()) == [(0, "d"), (1, "a"), (3, "c")]


def test_dropping_near_duplicates_keeps_different_texts_without_an_id_or_with_the_same_one(spark):
    texts = [prose(80, k) for k in range(8)]
    near = edited(prose(200, 9), 2)
    docs = spark.createDataFrame(
        [(None, texts[0], "a"), (None, texts[1], "b"), (None, texts[2], "c"), (None, texts[2], "d"), (None, None, "e"),
         (None, None, "f"), (5, texts[3], "g"), (5, texts[4], "h"), (1, prose(200, 9), "i"), (6, near, "j"),
         (6, texts[5], "k"), (None, texts[5], "l")], "doc_id long, text string, key string")
    kept = sorted(r.key for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert [k for k in kept if k not in "cd"] == ["a", "b", "e", "f", "g", "h", "i", "k"]
    assert len(kept) == 9  # one of the two copies c and d
