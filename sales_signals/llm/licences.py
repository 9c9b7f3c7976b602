"""Licence scans by canonical digests.

Texts that differ only in case, punctuation, copyright lines or accepted
spellings are the same licence. Each text is brought to one canonical form,
and its digest is looked up among those of known licences. Everything runs as
column expressions and one hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wordings that licence texts use for one another: the left becomes the right.
#: They are applied in this order, after punctuation has become spaces.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "attribution": "by",
    "noncommercial": "nc",
    "v2": "2",
    "v3": "3",
}
#: Likewise for several words, between which a text may break its lines.
PHRASES = {
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "gnu gpl": "gpl",
    "gnu general public license": "gpl",
    "creative commons": "cc",
    "version 2": "2",
    "version 3": "3",
    "2 0": "2",
    "3 0": "3",
    "4 0": "4",
}


def _reworded(form: Column, wordings: dict[str, str]) -> Column:
    for variant, wording in wordings.items():
        form = F.replace(form, F.lit(f" {variant} "), F.lit(f" {wording} "))
    return form


def canonical(text: Column) -> Column:
    """Canonical form of a text, line by line, but for ``PHRASES``.

    Lower case, without copyright lines (with a year, its placeholder or a
    sign) and lines that only reserve all rights, one space for all that is no letter
    or digit, and one wording for each thing. Lines without anything left go.
    Null stays null.
    """
    form = F.lower(text)
    owned = F.lit(False)
    for sign in ("copyright", "(c)", "©", "all rights reserved"):
        owned = owned | F.contains(form, F.lit(sign))
    notice = (
        r"(?m)^\W*(?:(?:copyright|\(c\)|©)\W[^\n]*(?:[0-9]{4}|\byyyy\b|<year>)[^\n]*"
        r"|(?:copyright\s*\(c\)|(?:copyright\s*)?©)[^\n]*|all rights reserved\W*)$"
    )
    form = F.when(owned, F.regexp_replace(form, notice, "")).otherwise(form)
    form = F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")
    form = F.concat(F.lit(" "), F.regexp_replace(form, r" ?\n[ \n]*", " \n "), F.lit(" "))
    return _reworded(form, SPELLINGS)


def _whole(form: Column) -> Column:
    """Digest of an entire canonical form, line breaks as spaces."""
    joined = F.replace(F.replace(form, F.lit(" \n "), F.lit(" ")), F.lit("  "), F.lit(" "))
    return F.sha2(F.btrim(_reworded(joined, PHRASES)), 256)


def digests(known: DataFrame) -> DataFrame:
    """(licence, digest) of each row of ``known`` (licence, text)."""
    return known.select("licence", _whole(canonical(F.col("text"))).alias("digest"))


def scan(docs: DataFrame, known: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """(doc_id, whole_text, notices) for each row of ``docs``.

    ``whole_text`` names the licence that the entire text is, null if none.
    ``notices`` lists the licences that single lines state, in order of name;
    null and empty texts have none. ``known`` has (licence, text), where line
    breaks count as spaces; of two licences with one canonical form the first
    by name counts. ``more`` adds licences by (licence, digest). Repeated rows
    each get a row.
    """

    def parts(form: Column) -> Column:
        """The entire text and its lines, each with its digest."""

        def part(digest: Column, whole: bool) -> Column:
            return F.struct(F.lit(whole).alias("whole"), digest.alias("digest"))

        lines = F.split(_reworded(form, PHRASES), "\n")
        return F.concat(
            F.array(part(_whole(form), True)), F.transform(lines, lambda line: part(F.sha2(F.btrim(line), 256), False))
        )

    licences = digests(known)
    if more is not None:
        licences = licences.union(more.select("licence", "digest"))
    licences = licences.groupBy("digest").agg(F.min("licence").alias("licence"))
    # The outer transform gives the canonical form a name, so it is made once.
    forms = F.transform(F.array(canonical(F.col("text"))), parts)
    parts_of = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode_outer(F.flatten(forms)).alias("part"))
    found = (
        parts_of.join(licences, F.col("part.digest") == licences.digest)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(F.col("part.whole"), F.col("licence"))).alias("whole_text"),
            F.sort_array(F.collect_set(F.when(~F.col("part.whole"), F.col("licence")))).alias("notices"),
        )
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows.doc_id.eqNullSafe(found.doc_id) & (rows.text_hash == found.text_hash)
    return rows.join(found, same, "left").select(
        rows.doc_id, "whole_text", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
