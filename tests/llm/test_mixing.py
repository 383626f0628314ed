"""Tests for per-source targets and systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lessontally.llm.mixing import (
    mix_sources,
    plan_mix,
    cyclic_weights,
    with_source_targets,
)
from lessontally.session import overridden
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)

MIXTURE_SIZE_OPTIONS = {"total_share": 1.5, "max_epochs": 2}


@pytest.mark.parametrize(
    ("sizes", "total_share", "expected"),
    [
        # Weights are 3, 1, 2 and 3. Redistributing the excess from "Z" pushes the null source over its cap too.
        (
            {"Z": 10, "a": 500, "é": 290, None: 200},
            1.5,
            {"Z": 20, "a": 500, "é": 580, None: 400},
        ),
        ({"a": 100, "b": 100, "c": 100}, 0.6, {"a": 90, "b": 30, "c": 60}),
        ({"a": 0, "b": 10}, 9, {"a": 0, "b": 20}),
    ],
)
def test_caps_targets_and_redistributes_excess(spark, sizes, total_share, expected):
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets_df = with_source_targets(
        sources_df, cyclic_weights((3, 1, 2)), total_share, 2
    )
    assert dict(collect_sorted_tuples(targets_df, "source", "target")) == pytest.approx(
        expected
    )


def test_sources_with_null_weight_get_zero_target(spark):
    sources_df = spark.createDataFrame(
        [("a", 10), ("b", 90)], "source string, source_size long"
    )
    targets_df = with_source_targets(
        sources_df, F.when(F.col("source") == "a", 0.1), 1, 2
    )
    assert collect_sorted_tuples(targets_df, "source", "target") == [
        ("a", 20.0),
        ("b", 0.0),
    ]


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "w " * (5 if doc_id % 2 else doc_id % 97), "aabcd"[doc_id % 5])
        for doc_id in range(2000)
    ]
    docs = documents(spark, rows)
    weight = cyclic_weights((3, 1, 2))
    plan = collect_sorted_tuples(plan_mix(docs, weight, **MIXTURE_SIZE_OPTIONS))
    by_source = defaultdict(list)
    for doc_id, size, source_size, target, copies in plan:
        by_source[rows[doc_id][2], source_size, target].append((size, copies))
        assert copies in (
            math.floor(target / source_size),
            math.ceil(target / source_size),
        )
    for (_, source_size, target), source_rows in by_source.items():
        assert sum(size for size, _ in source_rows) == source_size
        assert abs(sum(size * copies for size, copies in source_rows) - target) < 96
        assert (
            abs(
                sum(copies for _, copies in source_rows)
                - len(source_rows) * target / source_size
            )
            < 1
        )

    with overridden(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_tuples(
                plan_mix(docs.repartition(5), weight, **MIXTURE_SIZE_OPTIONS)
            )
            == plan
        )
    assert (
        collect_sorted_tuples(plan_mix(docs, weight, **MIXTURE_SIZE_OPTIONS, seed=1))
        != plan
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 50_000, "a"), (2, "", "b")]
    docs = with_conflicting_columns(documents(spark, rows))
    weight = cyclic_weights((1,))
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_tuples(
        plan_mix(docs, weight, **MIXTURE_SIZE_OPTIONS), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    mix_df = mix_sources(docs, weight, **MIXTURE_SIZE_OPTIONS)
    assert mix_df.columns == [*docs.columns, "copy_"]
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(mix_df, "doc_id"))
        == planned_copies
    )
    assert (planned_copies[9004], planned_copies[None], planned_copies[2]) == (4, 2, 0)
