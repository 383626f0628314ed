"""Tests for detecting verbatim and edited copies of benchmark items."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lessontally.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.support import (
    ITEMS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    generate_random_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

word_lists = st.lists(st.integers(0, 3), max_size=14)


def alignment_score(left, right):
    matrix = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_word in enumerate(left):
        for j, right_word in enumerate(right):
            diagonal = matrix[i][j] + (2 if left_word == right_word else -1)
            matrix[i + 1][j + 1] = max(
                0, diagonal, matrix[i][j + 1] - 1, matrix[i + 1][j] - 1
            )
    return max(map(max, matrix))


@given(st.lists(st.tuples(word_lists, word_lists), min_size=1, max_size=5))
def test_batched_alignment_matches_reference_implementation(pairs):
    scores, _ = smith_waterman(
        *(pa.array(side, pa.list_(pa.int64())) for side in zip(*pairs))
    )
    assert scores.tolist() == [alignment_score(*pair) for pair in pairs]


def test_flags_only_contaminated_documents(spark):
    stock_phrase = "which of the following is"
    short_item, long_item, frequent_item = (
        generate_random_words(seed, size, 10**6)
        for seed, size in ((1, 30), (2, 900), (3, 20))
    )
    items = [
        (1, " ".join(short_item)),
        (2, " ".join(long_item)),
        (3, " ".join(frequent_item)),
        (4, f"{stock_phrase} {prose(4, 25)}"),
    ]
    injected_copies = {
        0: (1, short_item),
        1: (1, [f"“{word.upper()}”," for word in short_item]),
        2: (1, ["other" if i % 4 == 3 else word for i, word in enumerate(short_item)]),
        3: (1, [*short_item[:8], "put", "in", *short_item[8:15], *short_item[18:]]),
        4: (2, long_item[500:520]),
        **{doc_id: (3, frequent_item) for doc_id in range(5, 105)},
    }
    # Vary the offsets so that some copies cross passage boundaries.
    rows = [
        (
            doc_id,
            f"{prose(1000 + doc_id, 7 * doc_id)} {' '.join(words)} {prose(10, 99)}",
        )
        for doc_id, (_, words) in injected_copies.items()
    ]
    rows += [
        (doc_id, f"{prose(1000 + doc_id, 200)} {stock_phrase} {prose(11, 9)}")
        for doc_id in range(105, 300)
    ]
    rows += [
        (300, " ".join(short_item[::-1])),
        (301, " ".join(short_item[:6])),
        (302, f"{prose(5, 40_000)} {items[0][1]}"),
    ]

    flags_df = flag_contaminated(
        documents(spark, rows).repartition(3), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert flags_df.count() == len(rows)
    contaminated = {
        row.doc_id: row for row in flags_df.filter("contaminated").collect()
    }
    expected = {302: 1} | {
        doc_id: item_id for doc_id, (item_id, _) in injected_copies.items()
    }
    assert {doc_id: row.item_id for doc_id, row in contaminated.items()} == expected
    assert (
        contaminated[302].similarity,
        contaminated[302].aligned_words,
        contaminated[302].end_word,
    ) == (1, 30, 40_030)
    assert contaminated[2].similarity == (23 * 2 - 7) / 60


def test_flags_edited_and_partial_copies_regardless_of_document_frequency(spark):
    # The items and their edited copies are synthetic.
    short_item, long_item = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in (("short", 30), ("long", 59))
    )
    edited = " ".join(
        "other" if i % 4 == 3 else word for i, word in enumerate(short_item)
    )
    # Documents come in duplicate pairs, with the copy at a different offset in each pair.
    offsets = [9 * (i // 2) for i in range(100)]
    rows = [
        (i, f"{prose(offset, offset)} {edited}") for i, offset in enumerate(offsets)
    ]
    rows += [
        (100 + i, f"{prose(offset, offset)} {' '.join(long_item[20:36])}")
        for i, offset in enumerate(offsets)
    ]
    flags_df = flag_contaminated(
        documents(spark, rows),
        make_df(
            spark, ITEMS_SCHEMA, [(1, " ".join(short_item)), (2, " ".join(long_item))]
        ),
    )
    expected = [(i, 1, 19.5, offset + 30) for i, offset in enumerate(offsets)]
    expected += [(100 + i, 2, 16.0, offset + 16) for i, offset in enumerate(offsets)]
    assert collect_sorted_tuples(
        flags_df, "doc_id", "item_id", "aligned_words", "end_word"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_documents_and_items(spark):
    item_text = prose(1, 12)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(None, item_text), (None, item_text), (2, None), (3, ""), (4, "one text")],
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (9005, item_text), (None, item_text), (None, item_text)],
        )
    )
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sorted(
        EDGE_CASE_ROWS, key=repr
    )


def test_long_shared_template_matches_all_its_items_and_reports_best_match(spark):
    template, repeated, *questions = (
        " ".join(generate_random_words(seed, 20, 10**6)) for seed in range(42)
    )
    items = [(i, f"{template} {question}") for i, question in enumerate(questions)]
    items += [(100 + i, repeated) for i in range(30)]
    docs = documents(
        spark, [(1, f"{template} {prose(50, 30)}"), (2, items[7][1]), (3, repeated)]
    )
    flags_df = flag_contaminated(docs, make_df(spark, ITEMS_SCHEMA, items))
    scores = [
        alignment_score(text.split(), template.split() + generate_random_words(50, 30))
        for _, text in items[:40]
    ]
    best_item_id = scores.index(max(scores))
    assert collect_sorted_tuples(flags_df, "doc_id", "n_items", "item_id") == [
        (1, 40, best_item_id),
        (2, 40, 7),
        (3, 30, 100),
    ]


@pytest.mark.parametrize("family", [16, 17])
def test_flags_by_alignment_score_regardless_of_how_many_items_share_a_span(
    spark, family
):
    # The items and their edited copies are synthetic.
    def make_words(prefix, size):
        return [f"{prefix}w{i}" for i in range(size)]

    passage = make_words("reading", 50)
    instruction = make_words("instruction", 9)
    variants = [
        [*make_words("before", 15), f"name{i}", *make_words("after", 14)]
        for i in range(family)
    ]
    items = [(i, [*passage, *make_words(f"question{i}", 6)]) for i in range(family)]
    items += [(100 + i, words) for i, words in enumerate(variants)]
    items += [
        (200 + i, [*instruction, *make_words(f"task{i}", 25)]) for i in range(family)
    ]
    edited = ["other" if i % 4 == 3 else word for i, word in enumerate(variants[5])]
    rows = [
        (1, passage),
        (2, edited),
        (3, [*instruction, *make_words("unrelated", 25)]),
        (4, items[-1][1]),
    ]
    rows, items = (
        [(row_id, " ".join(words)) for row_id, words in records]
        for records in (rows, items)
    )
    flags_df = flag_contaminated(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    expected = [
        (1, family, 0, 50),
        (2, family, 100, 19.5),
        (3, 0, None, 0),
        (4, 1, 199 + family, 34),
    ]
    assert (
        collect_sorted_tuples(flags_df, "doc_id", "n_items", "item_id", "aligned_words")
        == expected
    )
