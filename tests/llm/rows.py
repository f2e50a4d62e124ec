"""Small tables for the corpus tests; every text, secret and address in them is made up."""

import random

LONG_WORDS = 60_000


def words(n, seed=0, letters="abcdeghilmnoprstu"):
    """``n`` invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n)]


def prose(n, seed=0):
    return " ".join(words(n, seed))


def edited(text, places, seed=0):
    """The text with some words replaced."""
    draw, parts = random.Random(seed), text.split(" ")
    for k in draw.sample(range(len(parts)), places):
        parts[k] = "changed" + str(draw.randint(0, 999))
    return " ".join(parts)


def odd_texts():
    """Null, empty, blank and very long texts, short ones, and characters beyond ASCII."""
    return [None, "", " \t\n\r\x0b\x0c ", "x", "two words", "É ß 漢字 😀 \u00a0 no\u00a0break \x1e mark",
            "line\nline\n\nline\n", prose(LONG_WORDS, 99), "a b c " * 40, "-----", "<|endoftext|> end"]


def documents(spark, texts, **columns):
    """A documents table with a clashing extra column ``row``; ids count from 1."""
    rows = [(k + 1, t, columns.get("lang", lambda k: "en")(k), columns.get("source", lambda k: "a")(k),
             len(t or ""), "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
