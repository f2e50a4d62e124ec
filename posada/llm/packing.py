"""Packing documents into fixed-length training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, is projected to a few dimensions
and gets the position of that point on a Hilbert curve.  Documents sorted by it have
similar neighbours, and the token stream in that order is cut every ``length`` tokens, so
that a sequence holds related documents and only the very last one needs padding.

Cases: a null or empty text is just its end-of-document id; repeated rows are packed one
by one, copies lie next to each other; an empty table gives no pieces; a null doc_id is
passed on; other columns are neither read nor returned.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posada.llm.totals import running_total
from posada.session import ensure_checkpoint_dir

LENGTH = 4096
END_ID = 2
AXES = 4
AXIS_BITS = 12
BUCKETS = 4096
CACHED_WORDS = 1_200_000
PART_BYTES = 1 << 23
_SEPARATOR = "\x1e"
_PROJECTION = np.random.default_rng(3).standard_normal((BUCKETS, AXES)).astype(np.float32)


#: How byte-level vocabularies write each byte: printable ones as themselves, the others
#: as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_PROBES = ("Word", "of,", "Élan.", "straße", "ÑANDÚ,", "señor", "Antidisestablishmentarianism.")


class WordEncoder:
    """Encodes whole texts with a tokenizer that never merges across white space.

    A word's ids do not depend on its neighbours then, so each new word is encoded once
    and looked up afterwards.  Ids are kept as unsigned 16-bit numbers.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has more ids than 16 bits hold")
        self.mark = self._ids(_SEPARATOR)
        self._forget()
        self.ends = {mark: self._ids(mark).tobytes() for mark in ("", ".", ",")}
        self.model = self.tokenizer.model
        if any(self._plain_word(w) != self._ids(w).tobytes() for w in _PROBES):
            self.model = None

    def _plain_word(self, word: str) -> bytes | None:
        """The ids of a word of Latin letters, with at most one mark after it, straight from
        the vocabulary's merges; None for any other word.

        This holds for vocabularies that lower-case words and part letters from marks, which
        is tried out on a few words first; it takes a third of the time of the whole tokenizer.
        """
        body, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        if self.model is None or not body.isalpha():
            return None
        if body.isascii():
            body = body.lower()
        elif max(body) < "\u0180" and "\u0130" not in body:
            body = body.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
        else:
            return None
        return array("H", [t.id for t in self.model.tokenize(body)]).tobytes() + self.ends[mark]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint16)

    def _ids_of_each(self, words: list[str]) -> dict[str, bytes]:
        """The ids of some different words, most of them encoded together."""
        found = {w: ids for w in words if w and (ids := self._plain_word(w)) is not None}
        words = [w for w in words if w not in found]
        odd = [w for w in words if not w or _SEPARATOR in w]
        found.update((w, self._ids(w).tobytes()) for w in odd)
        plain = [w for w in words if w not in found] if odd else words
        for start in range(0, len(plain), 2000):
            part = plain[start:start + 2000]
            ids = self._ids(f" {_SEPARATOR} ".join(part))
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) != 1 or len(cuts) != len(part) - 1:
                found.update((w, self._ids(w).tobytes()) for w in part)
                continue
            data = ids.tobytes()
            starts, ends = [0, *(2 * cuts + 2).tolist()], [*(2 * cuts).tolist(), len(data)]
            found.update(zip(part, (data[a:b] for a, b in zip(starts, ends))))
        return found

    def _learn(self, words: pa.Array) -> None:
        names = words.to_pylist()
        found = self._ids_of_each(names)
        ids = [found[w] for w in names]
        sizes = np.array([len(i) // 2 for i in ids], np.int64)
        self.words = pa.concat_arrays([self.words, words])
        self.starts = np.concatenate((self.starts, len(self.store) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.store = np.concatenate((self.store, np.frombuffer(b"".join(ids), np.uint16)))

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.store, self.starts, self.sizes = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids begin and end.

        Python sees only words that are new; for the others whole runs of ids are copied.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        known = pc.index_in(words, value_set=self.words)
        if known.null_count:
            if len(self.words) + known.null_count > CACHED_WORDS:
                self._forget()
                self._learn(words)
            else:
                self._learn(words.filter(pc.is_null(known)))
            known = pc.index_in(words, value_set=self.words)
        word = known.to_numpy()[coded.indices.to_numpy()]
        sizes = self.sizes[word]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.store[np.repeat(self.starts[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


_encoders: dict[int, WordEncoder] = {}


def hilbert_position(points: np.ndarray, bits: int) -> np.ndarray:
    """Where grid points (one row each) lie on the Hilbert curve (Skilling's transform)."""
    x = points.astype(np.int64).copy()
    axes = x.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(axes):
            high = (x[:, k] & bit) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, k]) & below)
            x[:, 0] ^= np.where(high, below, swap)
            x[:, k] ^= swap
    for k in range(1, axes):
        x[:, k] ^= x[:, k - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip[:, None]
    position = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(axes):
            position = (position << 1) | ((x[:, k] >> level) & 1)
    return position


def curve_position(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The curve position of each document's hashed token counts; ``bounds`` cut ``ids`` into documents."""
    document = np.repeat(np.arange(len(bounds) - 1) * BUCKETS, np.diff(bounds))
    counts = np.bincount(document + ids[bounds[0]:bounds[-1]] % BUCKETS, minlength=(len(bounds) - 1) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
    size = np.sqrt(np.einsum("ij,ij->i", counts, counts))[:, None]
    point = (counts @ _PROJECTION) / np.maximum(size, 1e-9)
    share = 0.5 + 0.5 * np.vectorize(math.erf, otypes=[float])(point / math.sqrt(2))
    grid = np.minimum((share * (1 << AXIS_BITS)).astype(np.int64), (1 << AXIS_BITS) - 1)
    return hilbert_position(grid, AXIS_BITS)


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows with about ``PART_BYTES`` of text; a longer text is one of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    yield from zip(edges[:-1], edges[1:])


def _encode(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer_json)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(tokenizer_json)
        for batch in batches:
            for first, end in _parts(batch.column("text")):
                ids, bounds = _encoders[key].encode(batch.column("text").slice(first, end - first))
                curve = [curve_position(ids, bounds[k:k + 257]) for k in range(0, end - first, 256)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, end - first),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    "doc_tokens": np.diff(bounds) + 1, "curve": np.concatenate(curve)})
        pa.default_memory_pool().release_unused()  # the worker process lives on for other stages

    return run


def _cut(length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(first, 256).to_pylist():
                    ids = np.append(np.frombuffer(row["ids"], np.uint16), end_id).astype("<u4")
                    start = 0
                    while start < len(ids):
                        sequence, offset = divmod(row["before"] + start, length)
                        piece = ids[start:start + length - offset]
                        rows.append((row["doc_id"], start, len(piece), len(ids), sequence, offset, piece.tobytes()))
                        start += len(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut the documents' tokens into sequences of ``length``; one row per piece.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer_file`` is a JSON file of the
    ``tokenizers`` library whose tokens never span white space, read on the driver only.
    Each document ends with ``end_id``.  A piece has its ``doc_id``, its ``start`` among
    the document's ``doc_tokens`` ids, its ``length``, the ``sequence_id`` it lies in and
    the ``offset`` there, and its ``ids`` as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ensure_checkpoint_dir(docs.sparkSession)
    # The checkpoint fixes the row numbers, which would change if a lost task ran again.
    encoded = (docs.select("doc_id", "text")
               .mapInArrow(_encode(tokenizer_json), "doc_id long, ids binary, doc_tokens long, curve long")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    placed = running_total(encoded.select("row", "curve", "doc_tokens"), "doc_tokens", ["curve", "row"])
    return (encoded.select("row", "doc_id", "ids").join(placed.select("row", "before"), "row")
            .mapInArrow(_cut(length, end_id), "doc_id long, start long, length long, doc_tokens long, "
                                              "sequence_id long, offset long, ids binary"))
