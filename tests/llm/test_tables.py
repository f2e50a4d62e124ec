"""Archives, packing, mixing, quality, languages and embeddings on small made-up tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posada.llm import embeddings, language, mixing, packing, quality, warc
from tests.llm.rows import documents, edited, odd_texts, prose, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_archives_give_back_every_payload(spark, scratch):
    html = [*odd_texts(), "same", "same", "x" * 3000, ""]
    pages = spark.createDataFrame([(k, f"http://a.example/{k}\r\nX: y" if k else None, h, 1) for k, h in enumerate(html)],
                                  "page_id long, url string, html string, bytes int")
    written = warc.write_archives(warc.with_revisits(pages), scratch, chunk_bytes=1000)
    chunks = warc.read_archives(written, scratch, chunk_bytes=700).collect()
    payloads = {k: (h or "").encode() for k, h in enumerate(html)}
    latest = {p: k for k, p in payloads.items()}
    for k, payload in payloads.items():
        rows = sorted((c for c in chunks if c.page_id == k), key=lambda c: c.chunk_no)
        assert rows[-1].last and rows[-1].payload_bytes == len(payload)
        assert rows[-1].payload_digest == warc.base32_digest(hashlib.sha1(payload).digest())
        if latest[payload] == k:
            assert rows[0].record_type == "response" and b"".join(c.data for c in rows) == payload
            assert max(len(c.data) for c in rows) <= 700
        else:
            assert (rows[0].record_type, rows[0].refers_to, len(rows)) == ("revisit", latest[payload], 1)
    several = warc.write_archives(warc.with_revisits(pages).repartition(6), scratch).checkpoint()
    tasks = warc.read_archives(several, scratch).select(F.spark_partition_id().alias("task")).distinct()
    assert several.count() == 6 and tasks.count() > 1
    assert warc.archive_round_trip(pages.limit(0)).collect() == []
    assert warc.archive_round_trip(pages, min_bytes=5).where("record_type = 'revisit'").count() == 0


def test_word_encoder_equals_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    plain = Tokenizer.from_file(TOKENIZER)
    texts = [*odd_texts(), "It's ΑΣ ΑΣ. e\u0301 \u0301x don't!!! ,, 12 3a", "a\x1cb\x1e \x1e", "a\u2003b\x85c"]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(["before", *texts]).slice(1))
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_id_once(spark):
    texts = [*odd_texts(), *[prose(200, k % 5) for k in range(30)]]
    rows = packing.pack(documents(spark, texts), TOKENIZER, length=256).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == k + 1), key=lambda r: r.start)
        assert b"".join(p.ids for p in pieces) == ids.tobytes() and {p.doc_tokens for p in pieces} == {len(ids)}
        assert [p.start for p in pieces] == np.cumsum([0, *[p.length for p in pieces[:-1]]]).tolist()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    fill = {s: sum(n for _, n in p) for s, p in by_sequence.items()}
    assert all(sorted(p)[k][0] == sum(n for _, n in sorted(p)[:k]) for p in by_sequence.values() for k in range(len(p)))
    assert all(n == 256 for s, n in fill.items() if s != max(fill))
    assert packing.pack(documents(spark, texts).limit(0), TOKENIZER).collect() == []
    assert zlib.crc32(rows[0].ids) == spark.createDataFrame([(bytes(rows[0].ids),)], "i binary").select(F.crc32("i")).first()[0]


def test_hilbert_curve_visits_every_cell_in_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    position = packing.hilbert_position(cells, 3)
    path = cells[np.argsort(position)]
    assert sorted(position) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def leaf_table(spark, rows):
    return spark.createDataFrame(rows, "domain string, lang string, tokens long")


def test_shortages_go_to_siblings_before_other_domains(spark):
    leaves = leaf_table(spark, [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), (None, None, 5)])
    weights = {("a",): 0.5, ("b",): 0.5, (None,): 0.0001, ("a", "x"): 0.5, ("a", "y"): 0.5}
    got = {(r.domain, r.lang): r.budget for r in
           mixing.leaf_budgets(leaves, ["domain", "lang"], weights, 400.0, max_epochs=2).collect()}
    assert got[("a", "x")] == pytest.approx(20) and got[("a", "y")] == pytest.approx(180, rel=1e-2)
    assert got[("b", "x")] == pytest.approx(200, rel=1e-2)
    over = mixing.leaf_budgets(leaves, ["domain", "lang"], weights, 1e9, max_epochs=2).agg(F.sum("budget")).first()[0]
    assert over == pytest.approx(2 * 2015)


def test_mix_reaches_weights_and_keeps_every_document(spark):
    df = documents(spark, [*odd_texts(), *[prose(50, k) for k in range(400)]], source=lambda k: "big" if k % 4 else "small")
    df = df.where(F.coalesce(F.length("text"), F.lit(0)) < 10_000)
    levels = {"source": F.col("source"), "lang": F.col("lang")}
    got = mixing.mix(df, levels, {("big",): 0.6, ("small",): 0.4})
    assert got.columns == df.columns and got.select("doc_id").distinct().count() == df.count()
    tokens = {r.source: r.n for r in got.groupBy("source").agg(F.sum(mixing.count_tokens(F.col("text"))).alias("n")).collect()}
    assert tokens["small"] / sum(tokens.values()) == pytest.approx(0.4, abs=0.02)
    half = mixing.mix(df, levels, {}, total=10_000.0)
    assert half.agg(F.sum(mixing.count_tokens(F.col("text")))).first()[0] == pytest.approx(10_000, rel=0.02)
    assert mixing.mix(df.limit(0), levels, {}).collect() == []


def figures(text):
    """The rule figures of a text, counted one by one."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(found) < 5000 else set()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_figures_and_verdicts(spark):
    good = [" ".join(words(100, k, "aeinst")) for k in range(60)]
    junk = [" ".join(w.upper() + "##%%" for w in words(100, k)) for k in range(20)]
    df = documents(spark, [*odd_texts(), *good, *junk, "a\na\n b\na #*\n" * 3])
    first = len(odd_texts())
    trusted = df.where(f"doc_id > {first} AND doc_id <= {first + 30}").select("doc_id")
    got = {r.doc_id: r for r in quality.with_quality(df, quality.trigram_ratios(df, trusted)).select("doc_id", "quality.*").collect()}
    for row in df.collect():
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures(row.text), row.doc_id
    assert all(got[first + k + 1].kept for k in range(60)) and not any(got[first + 61 + k].kept for k in range(20))
    assert quality.with_quality(df.limit(0), quality.trigram_ratios(df.limit(0), trusted)).collect() == []


def test_languages_of_unseen_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "éèstuvwx", "cc": "abcstuvw"}
    rows = [(" ".join(words(40, k, letters[lang])), lang) for k in range(60) for lang in letters]
    df = spark.createDataFrame(rows + [(None, "aa"), ("abc", None)], "text string, lang string")
    model = language.fit_languages(df)
    unseen = spark.createDataFrame([(" ".join(words(40, 999 + k, letters[lang])), lang) for k in range(20) for lang in letters]
                                   + [(t, "und") for t in (None, "", "12 --")] + [(prose(60_000), None)], "text string, lang string")
    got = unseen.select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert all(r.p.language == r.lang and 0 <= r.p.score <= 1 for r in got if r.lang)
    none = language.fit_languages(df.limit(0))
    assert {r.p.language for r in unseen.select(none.predict(F.col("text")).alias("p")).collect()} == {"und"}


def test_a_language_of_few_texts_copied_many_times_is_learned(spark):
    few, many = [prose(30, k) for k in range(4)], [" ".join(words(30, k, "éèüöäß")) for k in range(40)]
    df = spark.createDataFrame([(t, "few") for t in few * 500] + [(t, "many") for t in many], "text string, lang string")
    model = language.fit_languages(df, sample_per_language=4)
    assert model.languages.count("few") == 4  # a centroid for each text


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(1)
    centers = draw.standard_normal((40, 64))
    points = [c + draw.standard_normal(64) * s for c in centers for s in (0, 0.1, 0.2, 0.22, 0.25)]
    points += [centers[0] * 3] * 5 + [centers[1] + draw.standard_normal(64) * 0.05 for _ in range(600)]
    rows = [(k + 1, p.tolist(), 0) for k, p in enumerate(points)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    rows += [(len(rows) + k + 1, v, None) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    low = np.arange(len(points))
    for _ in range(50):
        low = np.array([low[n].min() for n in near])
    got = {r.vec_id: r for r in embeddings.near_vectors(df).collect()}
    assert len(got) == len(rows)
    for k in range(len(points)):
        assert (got[k + 1].n_links, got[k + 1].component_id) == (near[k].sum() - 1, low[k] + 1)
    assert all((r.n_links, r.component_id, r.kept) == (0, k, True) for k, r in got.items() if k > len(points))
    assert embeddings.near_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("block", [4096, 150])
def test_links_in_a_bucket_of_many_near_copies(spark, block):
    draw = np.random.default_rng(5)
    one = draw.normal(size=32)
    points = one / np.linalg.norm(one) + draw.normal(size=(700, 32)) * 0.04
    near = (points @ points.T) / np.outer(*[np.linalg.norm(points, axis=1)] * 2) >= 0.95
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.near_vectors(df, tables=12, block=block).collect()}
    links = np.array([got[k].n_links for k in range(len(points))])
    true = near.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.999 * true.sum() and 0.2 < near.mean() < 0.98
    assert {r.component_id for k, r in got.items() if true[k]} == {0}
