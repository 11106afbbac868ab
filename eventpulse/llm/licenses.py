"""Identify licences by the digest of their canonical form, with built-in functions only.

The canonical form ignores what the SPDX matching guidelines call immaterial: case, white space,
punctuation, comment marks, list numbering, copyright lines, equivalent spellings and whose name may
not be used for endorsement. Any other change gives another digest, so an altered licence is never
mistaken for the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.corpus import sanitized_text
from eventpulse.session import materialize

# Spellings that mean the same, and the one that stands for them.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# These may be wrapped over two lines, so they are replaced once all white space is gone.
EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder"}

_LINE_START = r"(?m)^[^\p{L}\p{N}©(\n]*+"
# Licences speak of "copyright notice" and the like, so the word alone doesn't make such a line.
_COPYRIGHT = (
    r"(?:copyright\h*+(?:\(c\)|[©\d<\[{])|©|\(c\)\h*+\d{4})[^\n]*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved)?"
)
_NUMBERING = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h(?=\h*+\p{L})"
# The third clause of BSD licences, where each project fills in its own name.
_ENDORSER = r"neither\n?the\n?names?\n?of(?s:.{1,100}?)nor\n?the\n?names"

# Catalogs of up to this many digests, about 10 MB, are sent to every task; larger ones are
# shuffled.
_MAX_BROADCAST_DIGESTS = 100_000


def canonicalize_lines(text: Column) -> Column:
    """Return the canonical form of each line of ``text``, with the line breaks between them."""
    text = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_NUMBERING})", ""
    )
    for spelling, standard in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(standard))
    text = F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    return F.regexp_replace(
        text, _ENDORSER, "neitherthenameofthecopyrightholdernorthenames"
    )


def _compute_digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"))
    for phrase, standard in EQUIVALENT_PHRASES.items():
        text = F.replace(text, F.lit(phrase), F.lit(standard))
    return F.sha2(text, 256).alias("digest")


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Turn ``license, text`` into a catalog of ``license, digest``, without the blank texts."""
    entries = texts.select(
        "license", canonicalize_lines(sanitized_text()).alias("lines")
    )
    return entries.filter(F.col("lines").rlike(r"[^\n]")).select(
        "license", _compute_digest(F.col("lines"))
    )


def identify_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each entire text, and each paragraph and line, in ``catalog`` (``license, digest``).

    Reads ``doc_id`` and ``text``. Returns per ``doc_id`` the canonical ``digest`` of its text, the
    ``license`` that the entire text is, or null, and the sorted ``licenses`` that it or any of its
    paragraphs or lines is.

    A null text is empty and has no licence. Rows that share a ``doc_id``, or have none, give one
    row with all their licences and their least digest. Catalog rows with a null are ignored; of
    licences with one digest, the first by name counts.
    """
    known = materialize(
        catalog.groupBy("digest").agg(F.min("license").alias("license"))
    )
    if known.count() <= _MAX_BROADCAST_DIGESTS:
        known = F.broadcast(known)

    lines = F.col("lines")
    entire = F.col("place") == 0
    paragraphs = F.array_remove(F.split(lines, "\n\n"), lines)
    units = (
        docs.select("doc_id", canonicalize_lines(sanitized_text()).alias("lines"))
        .select(
            "doc_id",
            F.posexplode(F.concat(F.array(lines), paragraphs, F.split(lines, "\n"))),
        )
        .toDF("doc_id", "place", "unit")
        .select("doc_id", entire.alias("entire"), _compute_digest(F.col("unit")))
    )
    found = units.join(known, "digest", "left").filter(
        F.col("entire") | F.isnotnull("license")
    )
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
        F.min(F.when(F.col("entire"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
