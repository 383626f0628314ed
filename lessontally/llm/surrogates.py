"""Replaces personal data by keyed surrogates of the same type, in DataFrame functions alone.

Across the whole corpus, all mentions of an entity get the same surrogate, and different entities get
different ones. A surrogate is drawn from a keyed hash of the entity, and drawn again if it collides with
another surrogate or with a real value of the corpus.
"""

from __future__ import annotations

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessontally.llm.frames import (
    join_summary,
    let,
    row_key,
    stored,
    unique_column_name,
    sanitized_text,
    workspace,
)
from lessontally.llm.person_names import LATIN, SCRIPTS
from lessontally.llm.personal_data import (
    PII_TOKEN_PATTERN,
    canonical_value,
    classify_mention,
    luhn_sum,
    extract_mentions,
)

# After this many collisions, assume the format has few unused values and add a character on each retry.
_FORMAT_PRESERVING_ATTEMPTS = 8


def replace_personal_data(docs: DataFrame, key: str | None) -> DataFrame:
    """Replace PII in ``text`` with surrogates and append a column counting the distinct mentions replaced.

    That column is ``n_replaced``, with underscores added if the name is taken. The replacement rules are:

    - email addresses keep their script and format but use a reserved domain;
    - phone, card and social security numbers are replaced digit for digit in each mention's format, keeping
      the first digit and, for cards, a valid check digit; IPv4 addresses stay valid and keep their width;
    - known given names map to others of the same gender and script; because the list is finite, these may
      also occur in the corpus;
    - other parts of a name become synthetic words in the same script that keep any gendered suffix.

    Once a name is detected in a text, its standalone occurrences in that text are replaced too.

    ``key`` makes the surrogates unpredictable; values derived from it are visible in query plans. Without
    a key, a digest of the texts containing PII is used: reruns are then deterministic, but any change to
    those texts changes all surrogates. Null texts stay null, and duplicate rows get identical results.
    Long texts are not truncated, other columns pass through, and empty input returns no rows.
    """
    row_key_col, replacements_col, n_replaced_col = (
        unique_column_name(docs, name) for name in ("row", "replacements", "n_replaced")
    )
    # Only texts with a mention are materialised and joined. The rest pass through without a shuffle.
    has_mention = F.size(extract_mentions(sanitized_text())) > 0
    with workspace(docs.sparkSession, "surrogates") as persist_result:
        pii_docs = stored(docs.filter(has_mention), "affected")
        mentions = stored(_extract_entity_mentions(pii_docs), "mentions")
        secret = hashlib.sha256((key or _corpus_digest(mentions)).encode()).hexdigest()
        surrogates = assign_surrogates(mentions.select("entity").distinct(), secret)
        map_entry = F.struct(
            "mention", _match_mention_format(F.col("mention"), F.col("surrogate"))
        )
        replacements_by_row = join_summary(mentions, surrogates, "entity").groupBy(
            F.col("row").alias(row_key_col)
        )
        replacements_by_row = replacements_by_row.agg(
            F.map_from_entries(F.collect_set(map_entry)).alias(replacements_col)
        )
        pseudonymised = persist_result(
            join_summary(
                pii_docs.withColumn(row_key_col, row_key()),
                replacements_by_row,
                row_key_col,
            )
            .withColumn(
                "text", _apply_replacements(sanitized_text(), F.col(replacements_col))
            )
            .withColumn(n_replaced_col, F.size(replacements_col).cast("long"))
            .drop(row_key_col, replacements_col)
        )
    return (
        docs.filter(~has_mention)
        .withColumn(n_replaced_col, F.lit(0).cast("long"))
        .union(pseudonymised)
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``entity``, a struct of ``kind`` and canonical ``value``."""
    kind = F.col("kind")
    value = F.col("value")
    collision_keys = ["kind", "surrogate"]
    entities = stored(entities.select("entity.*"), "entities")
    assigned = entities.filter(kind == "given_name").withColumn(
        "surrogate", _build_given_name_mapping(secret)[value]
    )
    pending = real_values = entities.filter(kind != "given_name").withColumn(
        "surrogate", value
    )
    for attempt in count():
        candidates = stored(
            pending.withColumn(
                "surrogate", _generate_candidate(kind, value, secret, attempt)
            ),
            "draws",
        )
        # Accept only the first row per surrogate. Real or assigned ones have a null value, so they sort first.
        reserved = (
            real_values.union(assigned)
            .join(candidates, collision_keys, "left_semi")
            .select(collision_keys)
        )
        is_first = (
            F.row_number().over(Window.partitionBy(collision_keys).orderBy(value)) == 1
        )
        checked_candidates = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).withColumn("granted", is_first)
        checked_candidates = stored(
            checked_candidates.filter(value.isNotNull()), "claims"
        )
        assigned = assigned.union(checked_candidates.filter("granted").drop("granted"))
        pending = checked_candidates.filter("NOT granted").drop("granted")
        if not pending.count():
            return assigned.select(F.struct(kind, value).alias("entity"), "surrogate")


def _extract_entity_mentions(docs: DataFrame) -> DataFrame:
    mentions = docs.select(row_key().alias("row"), sanitized_text())
    mentions = mentions.select(
        "row", F.explode(extract_mentions(F.col("text"))).alias("mention")
    )
    entity = F.struct(
        "kind", canonical_value(F.col("mention"), F.col("kind")).alias("value")
    )
    return mentions.withColumn("kind", classify_mention(F.col("mention"))).select(
        "row", "mention", entity.alias("entity")
    )


def _corpus_digest(mentions: DataFrame) -> str:
    return str(
        mentions.agg(
            *(
                F.sum(F.xxhash64("row", F.lit(salt)).cast("decimal(38)"))
                for salt in (0, 1)
            )
        ).first()[:]
    )


def _keyed_mention_hash(mention: Column, secret: str) -> Column:
    return F.sha2(F.concat(mention, F.lit(secret)), 256)


def _build_given_name_mapping(secret: str) -> Column:
    """Map each given name to the next one of the same script and gender, in keyed hash order."""
    entries = []
    for names in (
        names for script in SCRIPTS for names in (script.female, script.male)
    ):
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        entries += [
            f"{name}:{next_name}"
            for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return F.str_to_map(F.lit(",".join(entries)))


def _generate_candidate(
    kind: Column, value: Column, secret: str, attempt: int
) -> Column:
    """Generate a candidate surrogate for an entity, in canonical form."""
    extra_chars = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)

    def generate_from_seed(seed: Column) -> Column:
        digits = F.concat(
            F.left(value, F.lit(1)),
            _randomize_characters(F.substr(value, F.lit(2)), seed, extra_chars, "0"),
        )
        return (
            F.when(kind == "email", _generate_email(value, seed, extra_chars))
            .when(kind == "surname", _generate_surname(value, seed, extra_chars))
            .when(
                kind == "ip",
                _generate_ip_address(value, seed, keep_widths=not extra_chars),
            )
            .when(
                kind == "card",
                let(
                    F.left(digits, F.length(value) + extra_chars - 1),
                    _append_check_digit,
                ),
            )
            .otherwise(digits)
        )

    return let(
        _keyed_mention_hash(F.concat_ws(" ", kind, value, F.lit(str(attempt))), secret),
        generate_from_seed,
    )


def _random_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _randomize_characters(
    text: Column, seed: Column, extra_chars: int, pad_char: str
) -> Column:
    """Replace digits with random digits, and letters with a pronounceable sequence in the text's script."""

    def randomize_text(alphabets: Column) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            letters = F.when(character.rlike(r"\p{L}"), alphabets[position % 2])
            alphabet = F.when(character.rlike(r"\p{N}"), "0123456789").otherwise(
                letters
            )
            replacement = let(
                alphabet,
                lambda chars: F.substr(
                    chars, _random_index(seed, position, F.length(chars)) + 1, F.lit(1)
                ),
            )
            return F.coalesce(replacement, character)

        return F.array_join(
            F.transform(
                F.split(F.concat(text, F.lit(pad_char * extra_chars)), ""),
                replace_character,
            ),
            "",
        )

    script_alphabets = (
        F.when(
            text.rlike(rf"\p{{Is{script.unicode_name}}}"),
            F.lit([script.consonants, script.vowels]),
        )
        for script in SCRIPTS
        if script is not LATIN
    )
    return let(
        F.coalesce(*script_alphabets, F.lit([LATIN.consonants, LATIN.vowels])),
        randomize_text,
    )


def _generate_email(address: Column, seed: Column, extra_chars: int) -> Column:
    local_part = _randomize_characters(
        F.substring_index(address, "@", 1), seed, extra_chars, "0"
    )
    domain_prefix = _randomize_characters(
        F.regexp_extract(address, r"@(.*\.)", 1), F.reverse(seed), 0, ""
    )
    return F.concat(local_part, F.lit("@"), domain_prefix, F.lit("example"))


def _generate_surname(name: Column, seed: Column, extra_chars: int) -> Column:
    endings = "|".join(
        ending for script in SCRIPTS for ending in script.surname_endings.split()
    )
    stem, ending = (
        F.regexp_extract(name, rf"\A(..+?)({endings}|)\z", group) for group in (1, 2)
    )
    return F.initcap(
        F.concat(_randomize_characters(stem, seed, extra_chars, "a"), ending)
    )


def _generate_ip_address(address: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _random_index(seed, position, 256)
        width_index = F.length(octet) - 1
        return F.lit([1, 10, 100])[width_index] + _random_index(
            seed, position, F.lit([9, 90, 155])[width_index]
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _append_check_digit(digits: Column) -> Column:
    return F.concat(
        digits,
        F.pmod(-luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10)).cast("string"),
    )


def _match_mention_format(mention: Column, surrogate: Column) -> Column:
    """Format a canonical surrogate to match the case and layout of the original mention."""
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    original_digits = F.regexp_replace(mention, r"\D", "")
    country_code = F.left(original_digits, F.length(original_digits) - F.length(value))
    formatted = _interleave(
        F.split(mention, r"\d"), F.split(F.concat(country_code, surrogate), "")
    )
    return (
        F.when(kind.isin("card", "phone", "ssn"), formatted)
        .when((kind == "email") & ~mention.rlike(r"\p{Ll}"), F.upper(surrogate))
        .otherwise(surrogate)
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    matches = F.regexp_extract_all(text, F.lit(PII_TOKEN_PATTERN), 0)
    replaced = F.transform(
        matches, lambda match: F.coalesce(replacements[match], match)
    )
    return _interleave(F.split(text, PII_TOKEN_PATTERN), replaced)


def _interleave(gaps: Column, tokens: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, tokens, lambda gap, token: F.concat_ws("", gap, token)), ""
    )
