"""People who probably hold several accounts under slightly different spellings of their name."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.functions.components import connected_components
from posada.session import ensure_checkpoint_dir

#: Names shorter than this match only when equal.
MIN_LENGTH = 10
#: Names that share half a name are compared with each other up to this number.
MOST_COMPARED = 100
#: Lower-case Latin letters with marks, and the same letters without.
_MARKED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xDF, 0x250), *range(0x1E00, 0x1F00))}
_MARKED = {marked: plain for marked, plain in _MARKED.items() if plain.isascii()}


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents and with single spaces."""
    letters = F.translate(F.lower(name), "".join(_MARKED), "".join(_MARKED.values()))
    return F.trim(F.regexp_replace(F.regexp_replace(letters, r"\p{Mn}+", ""), r"\s+", " "))


def _shortened(name: Column) -> Column:
    """The name itself and what is left of it without one or two of its characters.

    ``first`` and ``second`` are where in ``rest`` the missing characters were.
    """
    def rest(text: Column, first: Column | None = None, second: Column | None = None) -> Column:
        gaps = [F.lit(-1) if gap is None else gap for gap in (first, second)]
        return F.struct(text.alias("rest"), gaps[0].cast("int").alias("first"), gaps[1].cast("int").alias("second"))

    tail = lambda after: F.substring(name, after + 2, F.length(name))
    one = lambda i: rest(F.concat(F.substring(name, F.lit(1), i), tail(i)), i)
    two = lambda i, j: rest(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, j - i - 1), tail(j)), i, j - 1)
    last = F.length(name) - 1
    return F.concat(F.array(rest(name)), F.transform(F.sequence(F.lit(0), last), one), F.flatten(F.transform(
        F.sequence(F.lit(0), last - 1), lambda i: F.transform(F.sequence(i + 1, last), lambda j: two(i, j)))))


def _halves(name: Column) -> Column:
    """Hashes of half names; two names at most two edits apart have one in common.

    Take half the length of the shorter name.  Either both end on the same characters of that
    length, or an edit lies there.  Then at most one is left for their first characters, and
    these leave the same rest without one of them.
    """
    def hashes(half: Column) -> Column:
        start = lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, half - i - 1)))
        end = F.xxhash64(F.lit("end"), F.substring(name, F.length(name) - half + 1, half))
        return F.concat(F.array(end), F.transform(F.sequence(F.lit(0), half - 1), start))

    half = F.floor(F.length(name) / 2).cast("int")
    return F.array_distinct(F.concat(hashes(half), hashes(half - 1)))  # the other name may be two shorter


def _near_names(names: DataFrame) -> DataFrame:
    """Links that connect all ``names`` (``node``, ``name``) at most two edits apart.

    Names that share half a name with few others are compared with these.  Where many share
    one, comparing all of them would take the square of their number, so they are linked by
    what is left of them without some characters.
    """
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = names.repartition(parts, "node").select("node", F.explode(_halves(F.col("name"))).alias("half"))
    # Spark takes exploded rows to be as small as the names; unhinted, it would broadcast them.
    sizes = halves.groupBy("half").agg(F.count("*").alias("size")).where("size > 1")
    shared = halves.hint("merge").join(sizes, "half").checkpoint()
    alike = (shared.where(F.col("size") <= MOST_COMPARED).join(names, "node")
             .groupBy("half").agg(F.collect_list(F.struct("node", "name")).alias("names")))
    links = (alike.select(F.explode("names").alias("a"), "names").select("a", F.explode("names").alias("b"))
             .where("a.node < b.node AND levenshtein(a.name, b.name, 2) >= 0")
             .select(F.col("b.node").alias("node"), F.col("a.node").alias("near")).distinct())
    crowded = shared.where(F.col("size") > MOST_COMPARED).select("node").distinct()
    return links if crowded.isEmpty() else links.union(_near_by_rests(names.join(crowded, "node", "left_semi")))


def _near_by_rests(names: DataFrame) -> DataFrame:
    """Links that connect all ``names`` at most two edits apart, however many are alike.

    Two names are that close exactly when they leave the same rest in one of four ways, each
    of which makes everyone in a group of rows close to one of them.  So each group gives one
    link per row, and neither pairs are listed nor distances computed.
    """
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rests = names.repartition(parts, "node").select("node", F.inline(_shortened(F.col("name"))))
    shared = rests.groupBy("rest").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("rest")
    rests = rests.hint("merge").join(shared, "rest").checkpoint()
    whole, one, two = rests.where("first < 0"), rests.where("first >= 0 AND second < 0"), rests.where("second >= 0")
    least = F.min("node").alias("near")
    # One character added or replaced, or one added and another removed.
    single = rests.where("second < 0")
    links = single.join(single.groupBy("rest").agg(least), "rest").select("node", "near")
    # Two added.
    links = links.union(two.join(whole.select("rest", F.col("node").alias("near")), "rest").select("node", "near"))
    # Two replaced: both are missing in the same places.
    places = ["rest", "first", "second"]
    links = links.union(two.join(two.groupBy(*places).agg(least), places).select("node", "near"))
    # One replaced and one added.
    either = two.select("node", "rest", F.explode(F.array_distinct(F.array("first", "second"))).alias("first"))
    links = links.union(either.join(one.groupBy("rest", "first").agg(least), ["rest", "first"]).select("node", "near"))
    return links.where("node <> near").distinct()


def duplicate_people(usuarios: DataFrame) -> DataFrame:
    """Accounts whose person has several, with the person's smallest account id and number of accounts.

    Names match if they are equal, case, accents and spacing aside, or if both have
    ``MIN_LENGTH`` or more characters and at most two single-character edits lie between
    them.  Accounts joined by a chain of matches are one person's.
    """
    ensure_checkpoint_dir(usuarios.sparkSession)
    accounts = usuarios.select("id", plain_name(F.col("nombre_completo")).alias("name")).where("name IS NOT NULL")
    names = accounts.groupBy("name").agg(F.min("id").alias("node"), F.count("*").alias("accounts")).checkpoint()
    groups = connected_components(_near_names(names.where(F.length("name") >= MIN_LENGTH)))
    people = names.join(groups, "node", "left").withColumn("id_persona", F.coalesce("root", "node"))
    several = people.groupBy("id_persona").agg(F.sum("accounts").alias("cuentas")).where("cuentas > 1")
    return (accounts.join(people.join(several, "id_persona").select("name", "id_persona", "cuentas"), "name")
            .select("id", "id_persona", "cuentas"))


DUPLICATE_PEOPLE_SQL = r"""
WITH RECURSIVE names AS (
  SELECT id, lower(strip_accents(trim(regexp_replace(nombre_completo, '\s+', ' ', 'g')))) AS name FROM usuarios
), matches AS (
  SELECT a.id, b.id AS other FROM names a JOIN names b
    ON a.name = b.name OR (length(a.name) >= 10 AND length(b.name) >= 10 AND levenshtein(a.name, b.name) <= 2)
), reached AS (
  SELECT id, other FROM matches
  UNION
  SELECT r.id, m.other FROM reached r JOIN matches m ON m.id = r.other
), people AS (
  SELECT id, min(other) AS id_persona FROM reached GROUP BY id
)
SELECT id, id_persona, count(*) OVER (PARTITION BY id_persona) AS cuentas FROM people QUALIFY cuentas > 1
"""
