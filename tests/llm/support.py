"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from lessontally.schemas import INT, LONG, TEXT, columns
from tests.support import make_df

DOCUMENTS_SCHEMA = columns(doc_id=LONG, text=TEXT, source=TEXT)
LABELS_SCHEMA = columns(doc_id=LONG, label=INT)
ITEMS_SCHEMA = columns(item_id=LONG, text=TEXT)

# Null, empty and whitespace-only text, a duplicate row, a duplicate id with different text, and a null id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b"),
    (9004, "Twice the same ÉTÉ 😀 row"),
    (9004, "Twice the same ÉTÉ 😀 row"),
    (9005, "one text"),
    (9005, "and\xa0another 文字 text\x00"),
    (None, "a text without an id"),
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row copy cell draw facts plan size score label learned number node component holder
    replacements n_replaced summary_key digest count a.b""".split()


def documents(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_random_words(seed, count, vocab_size=5000):
    """Generate pronounceable words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "".join(
            "bdfklmnrst"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(rank)
        )
        for rank in ranks
    ]


def prose(seed, count):
    words = generate_random_words(seed, count)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed, count):
    words = generate_random_words(seed, count)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * (count // 2)),
    ][seed % 3]


def collect_sorted_tuples(df, *col_names):
    """Collect rows as tuples in a deterministic order, optionally selecting only ``col_names``."""
    return sorted(
        (tuple(row) for row in (df.select(*col_names) if col_names else df).collect()),
        key=repr,
    )
