"""Chat records of many layouts as one stream of turns, formatted for training.

Records are JSON objects.  The set of a record's nested field paths is hashed to a
fingerprint, and the fingerprint selects the mapping that says where its turns are.  A new
layout is a new line in ``LAYOUTS``, not new code.

Each turn is formatted by itself, so a conversation of any length is never held whole.  The
formatted turns of a conversation, put together in order, are its training text.

Cases: a null text is empty, a null role too; half a surrogate pair becomes ``?``; fields
that no layout names are ignored; a record of an unknown layout, or that isn't JSON, gives
one row with ``known`` false; turns with the same place are ordered by role and text, those
without a place come last; repeated rows are turns of their own; rows without a conversation
id form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions.grouped import map_sorted_groups


class Said(NamedTuple):
    """One turn by ``role``; its text is in ``fields``, joined by a blank line where not empty."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        return set(self.fields)

    def turns(self, record: dict) -> Iterator[tuple[str | None, str | None]]:
        yield self.role, "\n\n".join(filter(None, (_text(record.get(f)) or "" for f in self.fields)))


class Listed(NamedTuple):
    """A list of turns in ``field``, each an object with a role and a text; ``names`` maps other names of roles."""

    field: str
    role: str
    text: str
    names: dict[str, str] = {}

    def paths(self) -> set[str]:
        return {f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"}

    def turns(self, record: dict) -> Iterator[tuple[str | None, str | None]]:
        for turn in record.get(self.field) or ():
            role = _text(turn.get(self.role))
            yield self.names.get(role, role), _text(turn.get(self.text))


#: Where the turns of each known layout are, in order.
LAYOUTS = (
    (Listed("messages", "role", "content"),),
    (Listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),),
    (Said("system", ("system",)), Listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    (Said("user", ("prompt",)),),
    (Said("assistant", ("completion",)),),
    (Said("user", ("prompt",)), Said("assistant", ("completion",))),
    (Said("user", ("prompt",)), Said("assistant", ("response",))),
    (Said("system", ("system",)), Said("user", ("prompt",)), Said("assistant", ("response",))),
    (Said("user", ("instruction",)), Said("assistant", ("output",))),
    (Said("user", ("instruction", "input")), Said("assistant", ("output",))),
    (Said("user", ("question",)), Said("assistant", ("answer",))),
)


def _text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-8", "replace").decode()


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all fields in a JSON value that hold no further ones."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, path + "[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    """A short digest of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def _layout_paths(layout: tuple) -> set[str]:
    return set().union(*[part.paths() for part in layout])


#: Paths that count for the fingerprint; a list of turns with something else in it is told apart by its bare path.
KNOWN_PATHS = {path[:end] for path in set().union(*map(_layout_paths, LAYOUTS))
               for end in (len(path), path.find("[]") + 2, path.find("[]")) if end > 1}
MAPPINGS = {fingerprint(_layout_paths(layout)): layout for layout in LAYOUTS}


def _read(text: str | None) -> tuple[str, list[tuple[str | None, str | None]] | None]:
    """The fingerprint of a record and its turns, or None if its layout is unknown."""
    try:
        record = json.loads(text or "null")
    except (ValueError, RecursionError):
        record = None
    paths = set(field_paths(record)) if isinstance(record, dict) else set()
    found = fingerprint(paths & KNOWN_PATHS)
    layout = MAPPINGS.get(found)
    return (found, [turn for part in layout for turn in part.turns(record)]) if layout else (fingerprint(paths), None)


def canonical_turns(records: DataFrame) -> DataFrame:
    """The turns of chat records in any known layout, a row each.

    ``records`` has ``conv_id``, ``turn`` (the record's place in its conversation) and the
    JSON text ``record``.  Returns ``conv_id``, ``turn``, ``part`` (the place within the
    record), ``role``, ``text``, ``fingerprint`` and ``known``.
    """
    names = ["conv_id", "turn", "part", "role", "text", "fingerprint", "known"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turn, text in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "turn", "record")]):
                found, turns = _read(text)
                known = turns is not None
                rows += [(conv_id, turn, k, role, said, found, known)
                         for k, (role, said) in enumerate(turns if known else [(None, None)])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names)

    return records.select("conv_id", "turn", "record").mapInArrow(
        run, "conv_id long, turn long, part int, role string, text string, fingerprint string, known boolean")


#: The marks of the template: before and after a turn's role, and after its text.
ROLE, SAID, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: What follows the first character of a control string of this or another common template,
#: any number of backslashes between them: <s>, </s>, <|name|>, [INST] and [/INST].
_ANGLE, _SQUARE = r"(?=\\*(?:/?s|\|\w+\|)>)", r"(?=\\*/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"(?<=<){_ANGLE}|(?<=\[){_SQUARE}", r"\\")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"(?<=<)\\{_ANGLE}|(?<=\[)\\{_SQUARE}", "")


def format_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Turns in the template, with the span of characters that a model learns to write.

    ``turns`` has ``role`` and ``text``; the result has ``formatted``, ``loss_start`` (from
    0) and ``loss_length`` in their place.  Only texts of the role ``learned`` have a span.
    """
    role, text = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    kept = [name for name in turns.columns if name not in ("role", "text", "formatted", "loss_start", "loss_length")]
    before = F.concat(F.lit(ROLE), escaped(role), F.lit(SAID))
    return (turns.select(*kept, before.alias("before"), escaped(text).alias("said"), (role == learned).alias("learned"))
            .select(*kept, F.concat("before", "said", F.lit(END)).alias("formatted"),
                    F.when(F.col("learned"), F.length("before")).otherwise(0).alias("loss_start"),
                    F.when(F.col("learned"), F.length("said")).otherwise(0).alias("loss_length")))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add ``role``, ``text`` and ``loss_text``, read from ``formatted`` and its span."""
    whole = F.col("formatted")
    said = F.instr(whole, SAID)
    role = F.substring(whole, F.lit(len(ROLE) + 1), said - len(ROLE) - 1)
    text = F.substring(whole, said + len(SAID), F.length(whole) - said - len(SAID) - len(END) + 1)
    loss = F.substring(whole, F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.withColumns({"role": unescaped(role), "text": unescaped(text), "loss_text": unescaped(loss)})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted turns say, to compare a corpus with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of every role and text, a line break
    after each), ``loss_chars``, ``loss_sha256`` (of the texts to learn) and
    ``formatted_chars``.  A conversation's turns are read one after the other, not gathered.
    """
    def digest(turns: Iterator[dict]) -> Iterator[dict]:
        said, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for turn in turns:
            said.update(f"{turn['role']}\n{turn['text']}\n".encode())
            learned.update(turn["loss_text"].encode())
            n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(turn["loss_text"]), chars + turn["chars"]
        yield {"conv_id": turn["conv_id"], "n_turns": n_turns, "turns_sha256": said.hexdigest(), "loss_chars": loss_chars,
               "loss_sha256": learned.hexdigest(), "formatted_chars": chars}

    turns = read_turns(formatted).select("conv_id", "turn", "part", "role", "text", "loss_text",
                                         F.length("formatted").cast("long").alias("chars"))
    schema = T.StructType([T.StructField(name, T.StringType() if name.endswith("sha256") else T.LongType()) for name in (
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")])
    return map_sorted_groups(turns, ["conv_id"], [F.col("turn").asc_nulls_last(), "part", "role", "text"], digest, schema)
