"""URL filtering by host and path rules, and by a Bloom filter cascade of listed hosts.

A cascade gives exact membership from a few bits per key, because all keys that will ever
be asked for are known: the hosts of the corpus.  Its first Bloom filter encodes the
listed hosts.  Some other hosts pass it by chance; the second filter encodes those, the
third the listed hosts that pass the second, and so on until none is left.  A host is
looked up level by level, and the level that first turns it away tells which kind it is.
Pages are thus judged where they are read, without a join.

Cases: a null url, or one without ``://``, has an empty host and path and is allowed; a
null listed host is ignored; repeated rows are judged one by one; without listed hosts
all others are allowed; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.text import mix
from posada.session import ensure_checkpoint_dir

HOSTS_PER_SHARD = 50_000
BROADCAST_BYTES = 64 << 20

Rule = tuple[str, str, str]  # host, path, verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a url, both empty if it has none."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The index of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path begins with the rule's.
    """
    longest = sorted(range(len(rules)), key=lambda k: -len(rules[k][0] + rules[k][1]))
    fits = [F.when(((host == rules[k][0]) | host.endswith("." + rules[k][0]))
                   & path.startswith(rules[k][1]), F.lit(k)) for k in longest]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def _positions(keys: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """The bits of each key (two 64-bit hashes) in the filter of a level."""
    first, second = mix(keys[:, 0] + np.uint64(level)), mix(keys[:, 1] ^ np.uint64(level)) | np.uint64(1)
    steps = np.arange(hashes, dtype=np.uint64)
    return ((first[:, None] + steps * second[:, None]) % np.uint64(bits)).astype(np.int64)


def _passes(keys: np.ndarray, level: int, filter_: tuple[int, int, bytes]) -> np.ndarray:
    bits, hashes, data = filter_
    at = _positions(keys, level, bits, hashes)
    return ((np.frombuffer(data, np.uint8)[at >> 3] >> (at & 7)) & 1).all(axis=1)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Filters that tell the listed keys from all others; each key is two 64-bit hashes."""
    filters = []
    encoded, tested = listed, others
    while len(encoded):
        error = min(0.5, len(encoded) / max(len(tested), 1)) if not filters else 0.5
        hashes = max(1, round(-math.log2(error)))
        bits = max(64, math.ceil(len(encoded) * hashes / math.log(2)))
        data = np.zeros(bits, np.uint8)
        data[_positions(encoded, len(filters), bits, hashes)] = 1
        filters.append((bits, hashes, np.packbits(data, bitorder="little").tobytes()))
        passing = tested[_passes(tested, len(filters) - 1, filters[-1])] if len(tested) else tested
        encoded, tested = passing, encoded
    return filters


def in_cascade(keys: np.ndarray, filters: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Whether each key is a listed one; right for every key that the cascade was built on."""
    listed = np.full(len(keys), len(filters) % 2 == 1)
    open_ = np.arange(len(keys))
    for level, filter_ in enumerate(filters):
        passes = _passes(keys[open_], level, filter_)
        listed[open_[~passes]] = level % 2 == 1
        open_ = open_[passes]
    return listed


def _keys(first: pd.Series, second: pd.Series) -> np.ndarray:
    return np.stack([first.to_numpy(np.int64), second.to_numpy(np.int64)], axis=1).view(np.uint64)


def _build_shard(hosts: pd.DataFrame) -> pd.DataFrame:
    keys, listed = _keys(hosts["first"], hosts["second"]), hosts["listed"].to_numpy(bool)
    return pd.DataFrame({"shard": hosts["shard"].iloc[:1],
                         "filters": [pickle.dumps(build_cascade(keys[listed], keys[~listed]))]})


def _lookup(cascades: dict[int, list[tuple[int, int, bytes]]]):
    """A function of shard and key that tells listed hosts; hosts of other shards are not listed."""
    @F.pandas_udf("boolean")
    def lookup(shard: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
        keys, found = _keys(first, second), np.zeros(len(shard), bool)
        for number, rows in shard.groupby(shard).indices.items():
            found[rows] = in_cascade(keys[rows], cascades.get(number, []))
        return pd.Series(found)

    return lookup


def with_listed(pages: DataFrame, host: str, listed: DataFrame, name: str = "listed",
                broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``name``: whether the column ``host`` is among the single column of ``listed``.

    The distinct hosts are dealt into shards, each with a cascade of its own.  All tasks
    get the cascades; if they exceed ``broadcast_bytes``, the pages pass over them in as
    many turns as keep each turn's share near it, and are written between turns, so that
    no task holds more than one share.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    key = listed.columns[0]
    hosts = (pages.select(F.col(host).alias("host"), F.lit(False).alias("listed"))
             .union(listed.where(F.col(key).isNotNull()).select(key, F.lit(True)))
             .groupBy("host").agg(F.max("listed").alias("listed")).checkpoint())
    shards = 1 + hosts.count() // HOSTS_PER_SHARD
    first, second = (lambda c: F.xxhash64(c)), (lambda c: F.xxhash64(F.lit("second"), c))
    shard = lambda c: F.pmod(F.xxhash64(F.lit("shard"), c), F.lit(shards))
    built = (hosts.select(shard(F.col("host")).alias("shard"), first(F.col("host")).alias("first"),
                          second(F.col("host")).alias("second"), "listed")
             .groupBy("shard").applyInPandas(_build_shard, "shard long, filters binary").checkpoint())
    size = built.agg(F.coalesce(F.sum(F.octet_length("filters")), F.lit(0))).first()[0]
    turns = 1 + size // broadcast_bytes
    pages = pages.withColumn(name, F.lit(False))
    for turn in range(turns):
        if turn:
            pages = pages.checkpoint()
        cascades = {s: pickle.loads(f) for s, f in built.where(F.col("shard") % turns == turn).collect()}
        found = _lookup(cascades)(shard(F.col(host)), first(F.col(host)), second(F.col(host)))
        pages = pages.withColumn(name, F.col(name) | found)
    return pages


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed_hosts: DataFrame) -> DataFrame:
    """Allow or block each page: by the longest rule that fits its url, else by its host.

    ``pages`` has ``page_id`` and ``url``; hosts in the single column of ``listed_hosts``
    are blocked unless a rule allows them.  Returns ``page_id``, ``host``, ``path``,
    ``rule`` (its host and path, or null), ``verdict`` and ``listed``.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = with_listed(split, "host", listed_hosts)
    number = matching_rule(F.col("host"), F.col("path"), rules)
    pick = lambda part: F.coalesce(*[F.when(number == k, F.lit(part(r))) for k, r in enumerate(rules)],
                                   F.lit(None).cast("string"))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", pick(lambda r: r[0] + r[1]).alias("rule"),
                         F.coalesce(pick(lambda r: r[2]), by_list).alias("verdict"), "listed")
