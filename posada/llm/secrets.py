"""Secret scan: credentials in texts, judged by who else has them.

Patterns find candidates in every text.  Across the corpus each candidate's value is then
counted by the distinct repositories it occurs in and by its owners, where copies of one
text have one owner together.  A value that many owners have is a copied example, such as
a key from a manual; one that few have looks live.  Only SQL functions are used, and only
places and hashes of the values are moved, never the texts.

Cases: a null or empty text has no secrets; repeated rows are scanned one by one but name
one owner; a null repository or owner counts as one of its own; an empty table gives an
empty result; columns other than those named are ignored or, by ``redact``, passed on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir

#: Kind, pattern, the group that holds the value, and the value's least length.  In this
#: order kinds are listed where two start at one place.
BASE_KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Formats of single services and files.
ADDED_KINDS = (
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 28),
    ("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{20,}", 0, 40),
)
#: A key that leaked to a few places is still live; examples from manuals have many more owners.
MAX_LIVE_OWNERS = 9
MASK = "[secret]"
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:long>"


def spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Where a pattern matches, leftmost and without overlaps, in code points.

    The text between the matches, got by splitting, gives their places.  Matches whose
    value is shorter than ``least`` are dropped afterwards, as they still use up their text.
    """
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches

    def add(found: Column, k: Column) -> Column:
        start = found["at"] + F.length(F.get(pieces, k))
        end = start + F.length(F.get(matches, k))
        value = F.get(values, k)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(value).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= least, F.concat(found["spans"], F.array(span)))
                        .otherwise(found["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    walked = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _candidates(docs: DataFrame, text: str) -> Column:
    kinds = [*BASE_KINDS, *ADDED_KINDS]
    return F.concat(*[spans_of(F.coalesce(text, F.lit("")), k, *kind) for k, kind in enumerate(kinds)])


def _wording(text: str) -> Column:
    """A hash of the text that case and white space do not change."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))


def _judged(found: DataFrame, max_live_owners: int) -> DataFrame:
    """Each row's spans in order, with how many repositories and owners share the value.

    ``found`` has ``row``, ``repository``, ``owner``, ``wording`` and ``spans``.  Returns
    ``row`` and ``spans``.
    """
    each = found.select("row", "repository", "owner", "wording", F.explode("spans").alias("span"))
    holders = each.select(F.col("span.value").alias("value"), "repository", "owner", "wording").distinct()
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    # Of the owners of one text a hash picks one, so that no owner is picked for all texts.
    picked = F.min(F.struct(F.xxhash64("wording", known("owner")), known("owner").alias("owner")))
    spread = (holders.groupBy("value", "wording").agg(picked.alias("picked"))
              .select("value", "picked.owner").distinct().groupBy("value").agg(F.count("*").alias("owners")))
    repositories = holders.select("value", known("repository").alias("repository")).distinct()
    spread = spread.join(repositories.groupBy("value").agg(F.count("*").alias("repositories")), "value")
    live = F.col("owners") <= max_live_owners
    judged = (each.withColumn("value", F.col("span.value")).join(spread.hint("rebalance"), "value")
              .select("row", F.struct("span.start", "span.rank", "span.end", "span.kind", "repositories", "owners",
                                      live.alias("live")).alias("span")))
    return judged.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def find_secrets(docs: DataFrame, repository: Column, owner: Column,
                 max_live_owners: int = MAX_LIVE_OWNERS) -> DataFrame:
    """The secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array ordered by place of ``start`` and ``end``
    (code points, end exclusive), ``rank`` and ``kind`` of the pattern, the distinct
    ``repositories`` and ``owners`` that have the value (copies of one text have one owner
    together), and ``live``: no more than ``max_live_owners`` have it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wording = F.when(F.size("spans") > 0, _wording("text")).alias("wording")
    found = (docs.select("doc_id", "text", repository.alias("repository"), owner.alias("owner"),
                         _candidates(docs, "text").alias("spans"))
             .select("doc_id", "repository", "owner", wording, "spans")
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    judged = _judged(found.where(F.size("spans") > 0), max_live_owners)
    nothing = F.array().cast(judged.schema["spans"].dataType)
    return (found.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce("spans", nothing).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with each span, or run of overlapping ones, replaced by ``mask``."""
    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        text_now = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.coalesce(text_now, done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def redact(docs: DataFrame, repository: Column, owner: Column,
           max_live_owners: int = MAX_LIVE_OWNERS) -> DataFrame:
    """``docs`` with live-looking secrets masked in ``text``; every row stays.

    Values that more than ``max_live_owners`` owners have are examples and stay readable.
    Only texts with a candidate are moved.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = docs.select(F.struct("*").alias("doc"), repository.alias("repository"), owner.alias("owner"),
                          _candidates(docs, "text").alias("spans"))
    clean = scanned.where(F.size("spans") == 0).select("doc")
    found = scanned.where(F.size("spans") > 0).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    judged = _judged(found.select("row", "repository", "owner", _wording("doc.text").alias("wording"), "spans"),
                     max_live_owners)
    live = F.filter("spans", lambda s: s["live"])
    joined = found.select("row", "doc").join(judged, "row", "left")
    text = F.when(F.size(live) > 0, masked(F.col("doc.text"), live)).otherwise(F.col("doc.text"))
    changed = joined.select(F.col("doc").withField("text", text).alias("doc"))
    return reduce(DataFrame.unionByName, [clean, changed]).select("doc.*")
