"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymise, mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last return the ``documents`` columns.

Every stage processes the full text, treats null text as empty, passes extra columns through regardless of
name, and returns an empty DataFrame for empty input. Identical rows form one duplicate group, so one is kept.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontally.llm import plans
from lessontally.llm.decontamination import drop_contaminated
from lessontally.llm.frames import workspace
from lessontally.llm.minhash import drop_near_duplicates
from lessontally.llm.mixing import mix_sources, cyclic_weights
from lessontally.llm.quality import fit_quality_model
from lessontally.llm.surrogates import replace_personal_data
from lessontally.scratch import scratch_scope
from lessontally.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier fitted on the labelled subset. Keep all rows if none is labelled."""
    return fit_quality_model(
        docs, plans.read_labels(spark, sf_dir, "quality")
    ).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts with no words are never treated as duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts are kept."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, and correct ``n_chars`` where a text changed."""
    pseudonymised_df = replace_personal_data(
        docs, spark.conf.get(plans.SURROGATE_KEY_SETTING, None)
    )
    replacement_count_col = pseudonymised_df.columns[-1]
    n_chars = F.when(F.col(replacement_count_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymised_df.withColumn("n_chars", n_chars).drop(replacement_count_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. ``copy`` indexes a document's copies."""
    return mix_sources(docs, cyclic_weights(plans.SOURCE_WEIGHTS), **plans.MIX_SIZE)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", pseudonymise),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output in the shared directory."""
    return _run_stages(spark, STAGES, sf_dir)


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    """Run each stage with its input stored in its workspace, so at most two copies of the corpus exist at once."""
    if not stages:
        return plans.read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    with workspace(spark, name) as materialize_output:
        return materialize_output(
            stage(spark, _run_stages(spark, upstream_stages, sf_dir), sf_dir)
        )


def main() -> None:
    """Build the training mix from a directory of input tables and write it as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the mix")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
