"""Licence detection by canonical digest, using only built-in DataFrame functions.

Each text is normalised to a canonical form that ignores differences with no effect on a licence's
meaning, loosely following the SPDX matching guidelines. Its digest is then joined to the digests of
known licences.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.llm.frames import let, stored, select_texts, sanitized_text, workspace
from lessontally.llm.license_texts import catalogue

# Maps spellings that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Catalogues with more digests than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 100_000

# Matches a copyright notice, but not a wrapped sentence whose line happens to start with "copyright".
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
)
_LIST_MARK = r"(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_LINE_OPENING = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}|\(?{_LIST_MARK})"
_SEPARATOR = r"[^a-z\n\p{L}\p{N}]"
# Matches any run of separators except a single space, which needs no replacement.
_PUNCTUATION = rf"(?:[^a-z \n\p{{L}}\p{{N}}]| {_SEPARATOR}){_SEPARATOR}*+"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue as a DataFrame of ``license_id`` and ``text``."""
    entries = F.explode(
        F.split(F.lit("\x1e".join(map("\x1f".join, catalogue()))), "\x1e")
    )
    entries_df = spark.range(0, 1, 1, 1).select(entries.alias("entry"))
    fields = F.split("entry", "\x1f")
    return entries_df.select(fields[0].alias("license_id"), fields[1].alias("text"))


def canonical_lines(text: Column) -> Column:
    """Return a text's non-empty lines, normalised to lowercase letters and digits with canonical spellings.

    Copyright notices and list markers are removed. Concatenating the lines gives the text's canonical
    form, which is therefore independent of line wrapping, hyphens and comment markers.
    """
    spelling_map = F.create_map(
        *map(F.lit, chain.from_iterable(EQUIVALENT_SPELLINGS.items()))
    )
    lowercased = F.concat(
        F.lit("\n"), F.replace(F.lower(text), F.lit("&"), F.lit(" and "))
    )
    cleaned = F.regexp_replace(
        F.regexp_replace(lowercased, _LINE_OPENING, "\n"), _PUNCTUATION, " "
    )
    words = F.split(F.replace(cleaned, F.lit("\n"), F.lit(" \n ")), " ")
    variants = list(EQUIVALENT_SPELLINGS)
    normalised = F.transform(
        words,
        lambda word: F.when(word.isin(variants), spelling_map[word]).otherwise(word),
    )
    return F.array_remove(F.split(F.array_join(normalised, ""), "\n"), "")


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the ``text_digest`` of its canonical form, and its matching licences.

    ``known_licenses`` has one ``license_id`` and ``text`` per variant. ``text_license`` is the licence that
    matches the full text, or null. ``licenses`` is a sorted list of that licence and any that match a single
    line, such as a footer notice. If a variant maps to several ids, the lowest is used.

    Null text is treated as empty, and an empty canonical form matches nothing. Duplicate rows get identical
    results. Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    with workspace(docs.sparkSession, "licenses") as persist_result:
        forms = known_licenses.select(
            "license_id",
            F.array_join(canonical_lines(sanitized_text()), "").alias("form"),
        )
        digests = forms.filter(F.col("form") != "").groupBy(
            F.sha2("form", 256).alias("digest")
        )
        digests = stored(
            digests.agg(F.min("license_id").alias("license_id")), "known-digests"
        )
        if digests.count() <= MAX_BROADCAST_DIGESTS:
            digests = F.broadcast(digests)

        # Part 0 is the full text, followed by its lines. Materialising immediately keeps the row ids stable.
        parts = let(
            canonical_lines(F.col("text")),
            lambda lines: F.array_prepend(lines, F.array_join(lines, "")),
        )
        numbered = select_texts(docs, F.monotonically_increasing_id().alias("number"))
        exploded = numbered.select(
            "number", "doc_id", F.posexplode_outer(parts).alias("part", "form")
        )
        joined = (
            exploded.withColumn("digest", F.sha2("form", 256))
            .drop("form")
            .join(digests, "digest", "left")
        )
        is_full_text = F.col("part") == 0
        scan_results = stored(
            joined.filter(is_full_text | F.col("license_id").isNotNull()), "findings"
        )
        return persist_result(
            scan_results.groupBy("number", "doc_id")
            .agg(
                F.max(F.when(is_full_text, F.col("digest"))).alias("text_digest"),
                F.max(F.when(is_full_text, F.col("license_id"))).alias("text_license"),
                F.array_sort(F.collect_set("license_id")).alias("licenses"),
            )
            .drop("number")
        )
