"""Tests for the shuffle count of operators that return full documents, with automatic broadcast joins disabled."""

import pytest

from lessontally.llm.minhash import drop_near_duplicates
from lessontally.llm.mixing import mix_sources, cyclic_weights
from lessontally.llm.surrogates import replace_personal_data
from lessontally.session import overridden
from tests.llm.support import documents
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    ("operator", "exchanges"),
    [
        (drop_near_duplicates, 2),
        (lambda docs: mix_sources(docs, cyclic_weights((1,))), 2),
        (lambda docs: replace_personal_data(docs, None), 0),
    ],
    ids=["near duplicates", "mixing", "personal data"],
)
def test_output_plan_has_at_most_one_shuffle_join(spark, operator, exchanges):
    # The email address is fake.
    result_df = operator(
        documents(
            spark, [(1, "write to a@example.org", "web"), (2, "or do not", "web")]
        )
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_executed_plan(result_df).count("Exchange ") == exchanges
