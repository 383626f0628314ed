"""Tests for the predefined corpus queries and the pipeline on sample, handwritten and empty tables."""

import hashlib
import inspect
import os
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

import corpus_pipeline
from lessontally.llm import plans
from lessontally.schemas import INT, LONG, TEXT, columns
from tests.llm.support import (
    ITEMS_SCHEMA,
    EDGE_CASE_ROWS,
    junk,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_language_model import brute_force_scores
from tests.llm.test_secret_scan import find_reference_spans
from tests.support import make_arrow_table

TABLE_SCHEMAS = {
    "documents": columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "labels": columns(doc_id=LONG, quality=INT, toxic=INT),
    "benchmark": ITEMS_SCHEMA,
    "embeddings": columns(vec_id=LONG, embedding=ArrayType(FloatType())),
}
PLANS = [
    function
    for _, function in inspect.getmembers(plans, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def write_corpus(data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


@pytest.mark.parametrize("plan", [*PLANS, corpus_pipeline.run])
def test_empty_tables_give_an_empty_result(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.hamming_neighbours, plans.HAMMING_NEIGHBOURS_SQL),
        (plans.near_duplicates, plans.NEAR_DUPLICATES_SQL),
    ],
    ids=["neighbours", "duplicates"],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        result_df = plan(spark, sample_dir)
        expected = connection.sql(statement)
        assert (result_df.columns, collect_sorted_tuples(result_df)) == (
            expected.columns,
            sorted(expected.fetchall(), key=repr),
        )


@pytest.fixture(scope="module")
def sample_documents(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def test_secret_digests_match_regex_reference(spark, sample_dir, sample_documents):
    rows = plans.secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(sample_documents) and any(row.live_spans for row in rows)
    for row in rows:
        spans = find_reference_spans(sample_documents[row.doc_id]["text"])
        kind_counts = Counter(kind for kind, _, _ in spans)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_shared_tokens_are_labelled_as_examples_and_duplicate_documents_count_once(
    spark, tmp_path
):
    # The tokens are fake.
    mirrored, repeated, quoted, placeholder = (
        f"ghp_{stem * 4}" for stem in ("ghijk", "lmnop", "qrstu", "xxxxx")
    )
    rows = [
        (0, mirrored, "en", "one"),
        (1, mirrored, "en", "two"),
        (2, placeholder, "en", "one"),
    ]
    rows += [(3, f"{quoted} here", "en", "one"), (4, f"{quoted} there", "en", "two")]
    rows += [(doc_id, repeated, "en", "one") for doc_id in range(5, 56)]
    findings_df = plans.secret_findings(spark, write_corpus(tmp_path, documents=rows))
    span = "prefixed:0:24"
    expected = [(doc_id, span, span, "") for doc_id in [0, 1, *range(5, 56)]]
    expected += [(2, span, "", ""), (3, span, "", span), (4, span, "", span)]
    assert collect_sorted_tuples(
        findings_df, "doc_id", "spans", "live_spans", "example_spans"
    ) == sorted(expected, key=repr)


def test_source_mix_upsamples_to_150_percent_of_word_count(
    spark, sample_dir, sample_documents
):
    rows = plans.source_mix(spark, sample_dir).collect()
    word_counts = {
        doc_id: len(words_of(document["text"]))
        for doc_id, document in sample_documents.items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size for row in rows
    )
    targets = {sample_documents[row.doc_id]["source"]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.05
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = plans.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_language_model_retains_singleton_ngrams(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    ids = [min(set(range(100)) - set(held_out_ids)), *held_out_ids[:2]]
    texts = ["seen just once", "seen just once", "three unknown words"]
    result_df = plans.language_model_scores(
        spark, write_corpus(tmp_path, documents=list(zip(ids, texts)))
    )
    scores = dict(collect_sorted_tuples(result_df, "doc_id", F.round("score", 5)))
    assert scores[ids[1]] > scores[ids[2]]
    assert [scores[doc_id] for doc_id in ids] == [
        score for *_, score in brute_force_scores(texts[:1], texts, 3, 0.75)
    ]


@pytest.mark.parametrize(
    ("plan", "label", "accuracy"),
    [(plans.quality_scores, "quality", 0.98), (plans.toxicity_scores, "toxic", 0.9)],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, sample_dir, plan, label, accuracy
):
    predictions_df = (
        plan(spark, sample_dir)
        .filter("held_out")
        .join(plans.read_labels(spark, sample_dir, label), "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("predicted") == F.col("label")).cast("int"))
        ).first()[0]
        >= accuracy
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    item_text = prose(999, 27)
    email = "made.up@example.org"
    texts = {
        doc_id: (junk if doc_id % 4 == 0 else prose)(doc_id, 150 + doc_id)
        for doc_id in range(80)
    }
    texts |= {
        81: texts[1],
        82: texts[2] + " More.",
        83: f"{prose(83, 162)}\n{item_text}",
        85: f"{prose(85, 200)} {email}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "only", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id % 4 > 0)) for doc_id in [*range(60), 85]],
        benchmark=[(1, item_text)],
    )
    mix = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in mix} == {
        doc_id for doc_id in range(80) if doc_id % 4
    } | {85}
    assert all(row.text == texts[row.doc_id] for row in mix if row.doc_id != 85)
    assert all(email not in row.text and row.n_chars == len(row.text) for row in mix)
    assert len(mix) in (91, 92) and {row["copy"] for row in mix} == {1, 2}


def test_every_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path, documents=[*EDGE_CASE_ROWS, (1, prose(1, 30_000))]
    )
    docs = with_conflicting_columns(plans.read_table(spark, data_dir, "documents"))
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
        assert {
            row[: len(docs.columns)] for row in collect_sorted_tuples(result_df)
        } == set(collect_sorted_tuples(docs))


def test_cli_runs_without_package_on_worker_pythonpath(tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, prose(1, 50))])
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        "--data-dir",
        data_dir,
        "--output",
        "mix",
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
    assert set(pq.read_table(tmp_path / "mix")["doc_id"].to_pylist()) == {1}
