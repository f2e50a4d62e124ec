"""Secrets, licences and url rules against plain Python versions of the same rules."""

import hashlib
import re
from pathlib import Path

from pyspark.sql import functions as F

from posada.llm import licences, secrets, url_filter
from tests.llm.rows import documents, odd_texts, prose

# All credentials here are made up for the test.
KEY = "AKIA" + "Z9" * 8
TEXTS = ["é😀 password=abc123def then token: 'zz' and SECRET=token=abcdef", f"x {KEY} y {KEY}Q AKIA12 AKIAAKIA", "api_key = \"" + "0f" * 15 + "\"",
         "deadbeef" * 3 + "g" + "a" * 23, "secret: token: abcdefgh", f"{KEY}", "ghp_" + "a1B2" * 9, "ghp_" + "zZ9x" * 9]


def base_spans(text):
    """The spans of the three base kinds, found with Python's regular expressions."""
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_secret_spans_and_owners(spark):
    df = documents(spark, [*TEXTS, *odd_texts(), TEXTS[7]], source=lambda k: f"owner{k}")
    got = {r.doc_id: r.spans for r in secrets.find_secrets(df, F.col("lang"), F.col("source")).collect()}
    for row in df.collect():
        base = [f"{s.kind}:{s.start}:{s.end}" for s in got[row.doc_id] if s.rank < 3]
        assert base == base_spans(row.text), row.doc_id
    assert {s.owners for s in got[6]} == {2} and got[6][0].live
    assert [s.kind for s in got[7]] == ["github"] and got[7][0].live
    assert [(s.kind, s.owners, s.live) for s in got[8]] == [("github", 1, True)]  # the last text is a copy of it


def test_only_values_of_many_owners_with_texts_of_their_own_are_examples(spark):
    example, leaked, copied = ("ghp_" + c * 36 for c in "xyz")
    many = secrets.MAX_LIVE_OWNERS + 1
    texts = [*[f"{prose(5, k)} {example}" for k in range(many)], *[f"{prose(5, k)} {leaked}" for k in range(2)],
             *[f"Page  with {copied}\n"] * many]
    df = documents(spark, texts, source=lambda k: f"owner{k}")
    got = [r.spans for r in secrets.find_secrets(df, F.col("lang"), F.col("source")).orderBy("doc_id").collect()]
    assert [[(s.kind, s.owners, s.live) for s in spans] for spans in got] == [
        *[[("github", many, False)]] * many, *[[("github", 2, True)]] * 2, *[[("github", 1, True)]] * many]


def test_redaction_masks_live_values_only(spark):
    example = "AKIA" + "EXAMPLE9" * 2
    examples = [f"manual {k} {example}" for k in range(secrets.MAX_LIVE_OWNERS + 1)]
    df = documents(spark, ["a password=abcdef1 b token=bcdefg2", "key " + KEY, "other " + KEY, None, prose(20), *examples],
                   source=lambda k: f"owner{k}")
    got = secrets.redact(df, F.col("source"), F.col("source"))
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: "a [secret] b [secret]", 2: "key [secret]", 3: "other [secret]", 4: None, 5: prose(20),
        **{6 + k: text for k, text in enumerate(examples)}}
    assert secrets.redact(df.limit(0), F.col("source"), F.col("source")).collect() == []


def test_licences_ignore_spelling_and_copyright_lines(spark):
    mit = dict(reversed([x for x in licences.KNOWN_LICENCES if x[0] == "MIT"]))["MIT"]
    changed = "/* Copyright (c) 1999 Somebody\n * " + mit.upper().replace("\n", "\n\n * ").replace("LICENSE", "licence")
    texts = [mit, changed, "Story.\nreleased under the MIT licence\nThe end.", mit + " and more", *odd_texts()]
    got = {r.doc_id: r for r in licences.find_licences(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[k].licence for k in (1, 2, 3, 4)] == ["MIT", "MIT", None, None]
    assert [got[k].notices for k in (1, 3, 4)] == [[], ["MIT"], []]
    assert got[5].digest is None and got[5].licence is None
    assert got[8].digest == hashlib.sha256(b"x").hexdigest()


def test_whole_licences_under_usual_headings(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    stored = {file.stem: file.read_text() for file in folder.iterdir()}
    assert set(stored) == {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
                           "LGPL-3.0-only", "MPL-2.0", "Unlicense"}
    mit = licences.KNOWN_LICENCES[0][1].removeprefix("MIT License\n")
    bsd = stored["BSD-3-Clause"]
    cases = [*stored.items(), *[(name, " ".join(text.split())) for name, text in stored.items() if name[:3] in ("BSD", "Unl")],
             *[(name, text.replace("http:", "https:")) for name, text in stored.items()],
             ("MIT", mit), ("MIT", "The MIT License (MIT)\n\nCopyright Jane Doe <jane@example.com>\n\n" + mit),
             ("MIT", "# License\n\nCopyright: The Example Authors\n" + mit.replace("copyright notice", "\ncopyright notice")),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Example\nAll rights reserved.\n\n" + bsd),
             ("BSD-3-Clause", bsd.replace("the copyright holder nor", "Example Inc. nor")),
             ("Apache-2.0", stored["Apache-2.0"].split("   APPENDIX:")[0]), (None, bsd + "\nNo use on Sundays.")]
    got = licences.find_licences(documents(spark, [text for _, text in cases])).orderBy("doc_id").collect()
    assert [r.licence for r in got] == [name for name, _ in cases]


def test_url_rules_and_cascade(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    urls = ["http://A.example.NET/en/1?x", "http://b.net", "https://b.net/", "x://badexample.net/en/", None, "no url",
            "http://spam.org/fr/1", "http://spam.org#/fr/", "http://h://i/", "http://u?p/"]
    df = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("spam.org",), (None,)], "h string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules, listed).orderBy("page_id").collect()]
    assert got == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "", None, "allow"),
                   ("b.net", "/", "net/", "block"), ("badexample.net", "/en/", "net/", "block"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("spam.org", "/fr/1", "org/fr/", "allow"), ("spam.org", "", None, "block"),
                   ("h:", "//i/", None, "allow"), ("u", "", None, "allow")]


def test_cascade_is_exact_for_all_keys_and_over_several_turns(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "HOSTS_PER_SHARD", 500)
    hosts = spark.range(3000).select(F.concat(F.lit("h"), "id").alias("host"))
    listed = hosts.where("pmod(xxhash64(host), 7) = 0")
    for limit in (1 << 20, 400):
        got = url_filter.with_listed(hosts, "host", listed, broadcast_bytes=limit)
        assert got.where("listed <> (pmod(xxhash64(host), 7) = 0)").count() == 0
        # Only the last turn's cascades are looked up when the result is read.
        assert got._jdf.queryExecution().optimizedPlan().toString().count("lookup(") == 1
    assert url_filter.with_listed(hosts, "host", listed.limit(0)).where("listed").count() == 0
