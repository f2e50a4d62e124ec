"""Licence scan: whole texts looked up among known licences by a canonical digest.

Case, punctuation, spacing, headings, copyright lines and equivalent spellings do not change
what a licence says, so they are taken out before a text is hashed.  A text is then a known
licence exactly if its digest is in the table of known ones; a notice that stands on a
line of its own in a longer text is looked up in the same way.  Only SQL functions are used.

Cases: a null, empty or purely punctuated text matches nothing; repeated rows are looked
up one by one; a text equal to two known licences is given the first name; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir

#: Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright holder": "copyright owner", "acknowledgement": "acknowledgment", "organisation": "organization",
    "favour": "favor", "merchantability": "merchantibility", "while": "whilst", "per cent": "percent", "https": "http",
}
#: The same where a line break stands between the words.
_SPELLINGS = {**SPELLINGS, **{a.replace(" ", "\n"): b.replace(" ", "\n") for a, b in SPELLINGS.items() if " " in a}}

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
          "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
          "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
          "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
          "THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_WARRANTY = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
                 "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
                 "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING "
                 "FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
                 "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

_END = "END OF TERMS AND CONDITIONS"
#: Addresses in the GNU licences, and other ones that were printed in their place.
_ADDRESSES = (("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
              ("licenses/why-not-lgpl", "philosophy/why-not-lgpl"))


def _stored_licences() -> list[tuple[str, str]]:
    """SPDX name and text of the licences in ``licence_texts``, in the forms they are used in."""
    found = []
    for file in sorted(files("posada.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        forms = {text, *[text.replace(new, old) for new, old in _ADDRESSES]}
        # Many leave out the advice after the terms.
        forms |= {part for form in forms for part in (form.split(_END)[0], form.split(_END)[0] + _END) if _END in form}
        if file.name.startswith("BSD"):
            forms |= {re.sub(r"COPYRIGHT HOLDERS?(?= (AND|OR) CONTRIBUTORS)", who, text) for who in ("AUTHOR", "REGENTS")}
            forms |= {re.sub(r"(?m)^\d\. ", "* ", form) for form in forms}
        found += [(file.name.removesuffix(".txt"), form) for form in sorted(forms)]
    return found


#: SPDX name and text of public licences and of common one-line notices.
KNOWN_LICENCES = (
    ("MIT", "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
            'and associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:\nThe above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.\n" + _AS_IS),
    ("ISC", "ISC License\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.\n" + _ISC_WARRANTY),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted.\n" + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *_stored_licences(),
)

#: Words that follow "copyright" in the terms of licences, where a line can begin with it.
_TERMS = (r"holders?|owners?|ownership|notices?|laws?|disclaimers?|interests?|licen[cs]es?|permissions?|statements?|"
          r"treaty|treaties|doctrines?|resulting|line|and|or|of|on|in|is|are|if|to|for|the\s+(?:software|program|library)")
_COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n(©]*(?:copyright\s*(?:\(c\)|©|\d)"
                   r"|copyright(?:[^\S\n]|:)+(?!(?:" + _TERMS + r")\b)[\p{L}<\[{]|\(c\)[^\n]*\b(?:19|20)\d\d\b|©|all rights reserved)[^\n]*$")
#: Lines before the terms that only name the licence, in canonical spelling.
_HEADING = (r"\A(?:(?:the )?(?:(?:mit|expat|isc|apache|unlicense|mozilla public|gnu (?:lesser |library )?general public|"
            r"(?:new |modified |revised |simplified )?bsd(?: [23] clause)?|[23] clause bsd|bsd zero clause|zero clause bsd) )?"
            r"license(?: (?:mit|expat|isc|x11|bsd|[23] clause))*(?: v(?:ersion)? ?\d[^\n]*)?\n"
            r"|version \d[^\n]*\n|http (?:www apache org licenses|fsf org)\n"
            r"|(?:51 franklin|59 temple|675 mass)[^\n]*\n)+")
#: The organisation that a BSD licence names.
_NAMED = r"neither the names? of [^\x00]{1,200}?\snor\s(?:the\s)?names\sof\s\w+\scontributors"


def canonical(text: Column) -> Column:
    """The text's lines in canonical spelling, joined by line breaks; empty lines are gone."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), _COPYRIGHT_LINE, "")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r" ?(\n ?)+", "\n")
    text = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), _SPELLINGS.items(), text)
    text = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), _HEADING, "")
    return F.regexp_replace(text, _NAMED, "neither the name of the copyright owner nor the names of its contributors")


def digest(canonical_text: Column) -> Column:
    """SHA-256 of canonical text, wherever its lines break; null for an empty one."""
    return F.when(canonical_text != "", F.sha2(F.translate(canonical_text, "\n", " "), 256))


def known_digests(spark: SparkSession, licences=KNOWN_LICENCES) -> DataFrame:
    """``digest`` and ``licence`` of pairs of a licence's name and text."""
    table = spark.createDataFrame(list(licences), "licence string, text string")
    return (table.select(digest(canonical(F.col("text"))).alias("digest"), "licence")
            .where("digest IS NOT NULL").groupBy("digest").agg(F.min("licence").alias("licence")))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Which rows of ``docs`` (``doc_id``, ``text``) are known licences or carry notices.

    Returns ``doc_id``, ``digest`` of the whole canonical text, ``licence`` (the one that
    the whole text is, or null) and ``notices`` (the licences that single lines name, in
    order of their names).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = known_digests(docs.sparkSession) if known is None else known
    texts = (docs.select("doc_id", canonical(F.col("text")).alias("text"))
             .withColumn("row", F.monotonically_increasing_id()))
    # One pass over the texts: position -1 is the whole text, the others are its lines.
    lines = F.transform(F.split("text", "\n"), lambda line, k: F.struct(k.alias("at"), digest(line).alias("digest")))
    whole = F.array(F.struct(F.lit(-1).alias("at"), digest(F.col("text")).alias("digest")))
    parts = texts.select("row", "doc_id", F.explode(F.concat(whole, lines)).alias("part"))
    found = (parts.select("row", "doc_id", "part.*").join(known, "digest", "left")
             .where("at = -1 OR licence IS NOT NULL").checkpoint())
    notices = found.where("at >= 0").groupBy("row").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    return (found.where("at = -1").join(notices, "row", "left")
            .select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
