"""The chosen-path join against a comparison of all pairs."""

import re

from pyspark.sql import functions as F

from posada.functions.components import connected_components
from posada.llm import near_duplicates as operator
from posada.llm.near_duplicates import near_duplicates
from tests.llm.rows import documents, edited, odd_texts, prose


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def groups(rows, percent):
    """doc_id -> (set size, smallest reachable id), comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (len(sets[i]), low[i]) for i in sets}


def check(df, percent):
    want = groups([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()], percent)
    got = near_duplicates(df, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == df.count() and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_near_copies_and_odd_texts(spark):
    base = prose(300, 1)
    chain = [base]
    for k in range(6):
        chain.append(edited(chain[-1], 4, k))
    texts = [*odd_texts(), *chain, *[edited(base, k % 9, k) for k in range(60)], *[base] * 30,
             *[prose(120, 50 + k) for k in range(30)], "two words", "TWO  words", "two", *odd_texts()]
    check(documents(spark, texts), 85)
    check(documents(spark, texts), 80)


def test_no_documents_and_null_ids(spark):
    df = documents(spark, ["a b c d e f", "a b c d e f"])
    assert near_duplicates(df.limit(0)).collect() == []
    one = near_duplicates(df.withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in one) == [(0, 2, False), (2, 2, True)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    star = [(1000, k) for k in range(900, 1400)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{k: 1 for k in range(2, 61)}, **{k: 900 for k in range(901, 1400)}}


def test_components_shuffle_links_few_times_a_round(spark, monkeypatch):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 9)] + [(20, 4), (20, 11), (12, 11)], "a long, b long")
    shuffles, checkpoint = [], type(links).checkpoint

    def noted(frame, *args):
        shuffles.append(len(re.findall(r"\bExchange ", frame._jdf.queryExecution().executedPlan().toString())))
        return checkpoint(frame, *args)

    monkeypatch.setattr(type(links), "checkpoint", noted)
    got = connected_components(links).collect()
    assert {r.node: r.root for r in got} == {k: 1 for k in (*range(2, 10), 11, 12, 20)}
    assert 1 < max(shuffles) <= 7, shuffles


def test_only_texts_to_compare_are_shuffled(spark, monkeypatch):
    texts = [prose(80, seed) for seed in range(40)]
    df = documents(spark, texts + [edited(t, 1, 7) for t in texts[:10]] + [None, "", "two words"])
    plans, persist = [], type(df).persist

    def noted(frame, *level):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return persist(frame, *level)

    monkeypatch.setattr(type(df), "persist", noted)
    check(df, 80)
    assert any("BroadcastHashJoin" in plan and "LeftSemi" in plan for plan in plans)
    monkeypatch.setattr(operator, "SENT_IDS", 0)  # too many ids to send
    check(df, 80)
