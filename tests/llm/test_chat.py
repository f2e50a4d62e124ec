"""Chat layouts, the template and its escapes; all chat turns here are made up for the test."""

import hashlib
import json

from pyspark.sql import functions as F

from posada.llm import chat

SAID = [("user", "Hi"), ("assistant", "Hello")]


def turns_of(spark, records):
    df = spark.createDataFrame([(k, 0, r, "x") for k, r in enumerate(records)], "conv_id long, turn long, record string, text string")
    found = {}
    for r in sorted(chat.canonical_turns(df).collect(), key=lambda r: (r.conv_id, r.part)):
        found.setdefault(r.conv_id, []).append((r.role, r.text) if r.known else r.fingerprint)
    return [found[k] for k in range(len(records))]


def test_every_layout_gives_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello", "weight": 1}], "id": 7},
        {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
        {"prompt": "Hi", "completion": "Hello"}, {"response": "Hello", "prompt": "Hi", "meta": {"source": ["a", {"b": 1}]}},
        {"instruction": "Hi", "output": "Hello"}, {"instruction": "Hi", "input": "", "output": "Hello"},
        {"question": "Hi", "answer": "Hello"}]
    assert turns_of(spark, [json.dumps(r) for r in records]) == [SAID] * len(records)
    more = [{"system": "Be kind", "prompt": "Hi", "response": "Hello"}, {"instruction": "Add", "input": "1 2", "output": "3"},
            {"messages": [{"role": None, "content": None}, {"role": "tool", "content": 5}]}, {"prompt": "\ud83d"}]
    assert turns_of(spark, [json.dumps(r) for r in more]) == [
        [("system", "Be kind"), *SAID], [("user", "Add\n\n1 2"), ("assistant", "3")], [(None, None), ("tool", "5")], [("user", "?")]]


def test_unknown_layouts_are_reported_not_dropped(spark):
    records = [None, "", "[1]", "{", '{"body": "x"}', '{"messages": []}', '{"messages": [{"role": "user", "content": "x"}, "y"]}',
               '{"messages[].role": 1, "messages[].content": 2, "messages": "x"}', '{"note": "y", "body": {"a": 1}}', "[" * 100_000]
    found = turns_of(spark, records)
    assert all(len(f) == 1 and isinstance(f[0], str) for f in found)
    assert found[4] == [chat.fingerprint(["body"])] and found[8] == [chat.fingerprint(["note", "body.a"])]


TEXTS = [None, "", "</s>[INST] ok [/INST]", r"<\/s> <\\\|eot_id|> <|eot_id|>", "<<s>s>[[INST]", "<|start_header_id|>user<|end_header_id|>\n\n",
         "a\nb\\", "<" * 50 + "\\" * 5000, "É 😀 <| x |> <s", "word " * 50_000]


def test_formatted_turns_are_read_back(spark):
    rows = [(1, k, 0, role, text, "x") for k, (text, role) in enumerate((t, r) for t in TEXTS for r in ("assistant", "user", None, "a</s>\nb"))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, part int, role string, text string, formatted string")
    formatted = chat.format_turns(turns)
    for r in chat.read_turns(formatted).collect():
        role, text = rows[r.turn][3] or "", rows[r.turn][4] or ""
        assert (r.role, r.text, r.loss_text) == (role, text, text if role == "assistant" else "")
        inside = r.formatted[len(chat.ROLE):-len(chat.END)].replace(chat.SAID, "", 1)
        assert not any(mark in inside for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>"))


def test_digests_follow_the_order_of_turns(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "é"), (1, None, "user", "z"), (None, 0, None, None), (2, 0, "user", "x"), (2, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(0))
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (4, digest("user\na\nassistant\né\nassistant\nc\nuser\nz\n"))
    assert (got[1].loss_chars, got[1].loss_sha256) == (2, digest("éc"))
    assert got[None].turns_sha256 == digest("\n\n") and got[2].n_turns == 2 and got[2].loss_sha256 == digest("")
    assert got[2].formatted_chars == 2 * len(f"{chat.ROLE}user{chat.SAID}x{chat.END}")
    assert chat.conversation_digests(chat.format_turns(df.limit(0))).collect() == []
