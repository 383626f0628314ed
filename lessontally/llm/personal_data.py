"""Detects personal data in texts, as column expressions.

A *mention* is a stretch of text, and its *entity* what it refers to, however it is written: a kind and
a canonical value. A person is recognised by a title or a known given name before capitalised words, and
a card number by its grouping or else by its check digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessontally.llm.person_names import SCRIPTS

GIVEN_NAMES = [
    name for script in SCRIPTS for name in f"{script.female} {script.male}".split()
]

_TITLES = [title for script in SCRIPTS for title in script.titles.split()]
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NAME_WORD_PATTERN = (
    r"(?:\p{Lu}'|Ma?c)?\p{Lu}\p{Ll}++(?![\p{L}\p{N}_@]|[.+-][\w.%+-]{0,64}+@)"
)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})"
    rf"(?:(?:(?:{'|'.join(_TITLES)})\.? ){{1,3}}|(?:{'|'.join(GIVEN_NAMES)}) (?:\p{{Lu}}\. )?)"
    rf"{_NAME_WORD_PATTERN}(?:[ -]{_NAME_WORD_PATTERN}){{0,2}}"
)
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_EMAIL_PATTERN = (
    rf"{_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,16}}\p{{L}}{{2,}}+"
)
# Patterns are tried in this order.
_NUMBER_PATTERNS_BY_KIND = {
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{14,19}|[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
}
_NUMBER_PATTERN = rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(_NUMBER_PATTERNS_BY_KIND.values())})(?![\p{{L}}\p{{N}}])"


def _build_pii_pattern(name_pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:(?<![._%+-]){_EMAIL_PATTERN}|{_NUMBER_PATTERN}|{name_pattern})"


# Matches every candidate mention, including standalone words that may repeat a name detected in the text.
PII_TOKEN_PATTERN = _build_pii_pattern(_NAME_WORD_PATTERN)


def extract_mentions(text: Column) -> Column:
    """Extract the distinct mentions in a text. Each word of a name is a separate mention; titles are excluded."""

    def split_into_mentions(match: Column) -> Column:
        words = F.filter(
            F.regexp_extract_all(match, F.lit(_NAME_WORD_PATTERN), 0),
            lambda word: ~word.isin(_TITLES),
        )
        return F.when(match.rlike(r"[@\d]"), F.array(match)).otherwise(words)

    def is_valid_match(match: Column) -> Column:
        return F.when(match.rlike(r"\A\d+\z"), luhn_sum(match) % 10 == 0).otherwise(
            True
        )

    matches = F.regexp_extract_all(text, F.lit(_build_pii_pattern(_PERSON_PATTERN)), 0)
    return F.array_distinct(
        F.flatten(F.transform(F.filter(matches, is_valid_match), split_into_mentions))
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string, which is a multiple of ten for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as ``email``, ``ip``, ``card``, ``ssn``, ``phone``, ``given_name`` or ``surname``."""
    kind = F.when(mention.contains("@"), "email")
    for name, pattern in _NUMBER_PATTERNS_BY_KIND.items():
        kind = kind.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
    return kind.when(mention.isin(GIVEN_NAMES), "given_name").otherwise("surname")


def canonical_value(mention: Column, kind: Column) -> Column:
    """Normalise a mention to its canonical value, stripping the country code from North American numbers."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(kind == "email", F.lower(mention))
        .when(kind == "phone", F.regexp_replace(digits, r"\A1(?=\d{10}\z)", ""))
        .when(kind.isin("card", "ssn"), digits)
        .otherwise(mention)
    )
