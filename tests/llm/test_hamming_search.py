"""Tests comparing multi-index hashing with brute-force Hamming search."""

import random

import pytest
from pyspark.sql import functions as F

from lessontally.llm.hamming_search import nearest_codes, sign_code
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns


def codes(spark, rows):
    return spark.createDataFrame(rows, "id long, code binary")


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        query_bits = int.from_bytes(query, "big")
        candidates = (
            ((query_bits ^ int.from_bytes(code, "big")).bit_count(), code_id)
            for code_id, code in rows
            if code_id != query_id
        )
        for rank, (distance, code_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, code_id, distance


@pytest.mark.parametrize(("code_bytes", "rows_per_shard"), [(8, 700), (3, 10**6)])
def test_neighbours_match_brute_force_including_ties(spark, code_bytes, rows_per_shard):
    rng = random.Random(code_bytes)
    duplicate_code = rng.randbytes(code_bytes)
    rows = [
        (code_id, duplicate_code if code_id % 3 == 0 else rng.randbytes(code_bytes))
        for code_id in range(3000)
    ]
    neighbours_df = nearest_codes(
        codes(spark, rows),
        codes(spark, rows[::100]),
        7,
        rows_per_shard=rows_per_shard,
        queries_per_block=8,
    )
    assert collect_sorted_tuples(neighbours_df) == sorted(
        brute_force_top_k(rows, rows[::100], 7), key=repr
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, b"\x00\x00"),
        (1, b"\x00\x00"),
        (2, b"\xff\xff"),
        (3, b"\x01"),
        (3, b"\x07"),
        (4, None),
        (None, b""),
    ]
    neighbours_df = nearest_codes(
        with_conflicting_columns(codes(spark, rows)),
        codes(spark, [(1, b""), (4, None)]),
        5,
    )
    assert collect_sorted_tuples(neighbours_df) == [(1, 1, 3, 1), (1, 2, 2, 16)]


def test_sign_code(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, -2.0, 3.0, 4.0], [], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(sign_code(F.col("vector"))).collect()] == [
        b"\x85\x80",
        b"\x00",
        None,
    ]
