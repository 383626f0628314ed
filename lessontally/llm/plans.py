"""Entry points that run the corpus operators with production parameters on full tables in ``data_dir``.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``), each as
``<name>.parquet``. Each model holds out one fold of the ids for evaluation.

The ``_SQL`` constants are DuckDB reference queries for the results, or for their exact (non-approximate)
columns. The tests compare them with the Spark output.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.llm.decontamination import flag_contaminated
from lessontally.llm.hamming_search import nearest_codes, sign_code
from lessontally.llm.language_model import train_and_score
from lessontally.llm.licenses import load_known_licenses, scan_licenses
from lessontally.llm.minhash import near_duplicate_groups
from lessontally.llm.mixing import plan_mix, cyclic_weights
from lessontally.llm.quality import fit_quality_model
from lessontally.llm.secret_scan import BASE_DETECTORS, scan_secrets
from lessontally.llm.surrogates import replace_personal_data
from lessontally.llm.toxicity import fit_toxicity_model

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.lessontally.surrogate.secret"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE = {"total_share": 1.5, "max_epochs": 2.0}

_WORDS_SQL = rf"""(
    SELECT *, regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                                 '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the corpus."""
    # A discount below 1 keeps the n-grams that were seen only once.
    model, scores = train_and_score(
        read_table(spark, data_dir, "documents"), ~_in_fold(0, 10), discount=0.75
    )
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    held_out = (~F.col("learned")).alias("held_out")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by sign-bit Hamming distance for each embedding id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.filter(F.col("id") % 100 == 0), k=10)


HAMMING_NEIGHBOURS_SQL = """
    WITH codes AS (
        SELECT vec_id, [place FOR value, place IN embedding IF value > 0 AND NOT isnan(value)] AS ones
        FROM embeddings WHERE embedding IS NOT NULL
    ), distances AS (
        SELECT query.vec_id AS query_id, other.vec_id AS neighbour_id,
               len(query.ones) + len(other.ones) - 2 * len(list_intersect(query.ones, other.ones)) AS distance
        FROM codes query JOIN codes other ON query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
           neighbour_id, distance
    FROM distances QUALIFY rank <= 10
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a threshold of 80% Jaccard similarity over four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=80
    )


NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE places AS (
        SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM {_WORDS_SQL}
    ), shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                                          lead(word, 3) OVER onward) AS shingle
        FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(length - 3, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT one.doc_id, other.doc_id AS linked FROM sized one JOIN sized other USING (shingle)
        GROUP BY ALL HAVING 100 * count(*) >= 80 * (max(one.n_shingles + other.n_shingles) - count(*))
    ), reached AS (
        SELECT doc_id AS origin, doc_id FROM documents
        UNION
        SELECT origin, linked FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document, and each of its lines, against the known licence texts."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), load_known_licenses(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, 0.5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        cyclic_weights(SOURCE_WEIGHTS),
        **MIX_SIZE,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, 0.3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the closest match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with surrogates for its personal data, keyed by ``SURROGATE_KEY_SETTING``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(SURROGATE_KEY_SETTING, None))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials found in each document as ``kind:start:end``.

    Each source is treated as an owner and each document as a repository. Exact duplicate documents count once.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    docs = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(
        docs, owner=F.col("source"), repository=F.col("doc_id"), merge_copies=True
    ).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the column ``name``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
