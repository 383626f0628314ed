"""Tests for graph queries against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from lessontally.operators import graph
from lessontally.operators.links import lesson_centrality, find_duplicate_accounts
from lessontally.plans.extracts import DEDUP_LATEST_COMPLETION_SQL
from lessontally.plans.graphs import (
    DUPLICATE_ACCOUNT_GROUPS_SQL,
    duplicate_account_groups,
    lesson_flow_rank,
)
from lessontally.schemas import (
    COMPLETIONS_SCHEMA,
    LEARNERS_SCHEMA,
    LONG,
    ROSTERS_SCHEMA,
    columns,
)
from lessontally.session import overridden
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    march,
    collect_sorted_rows,
    query_duckdb_rows,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_pagerank(latest_records):
    ordered = sorted(
        (user, day, completion_id, lesson)
        for completion_id, user, lesson, day in latest_records
    )
    transitions = [
        (a[3], b[3]) for a, b in pairwise(ordered) if a[0] == b[0] and a[3] != b[3]
    ]
    out_degree = Counter(source for source, _ in transitions)
    in_degree = Counter(target for _, target in transitions)
    lessons = sorted({row[3] for row in ordered})
    scores = dict.fromkeys(lessons, 1 / len(lessons))
    for _ in range(20):
        dangling_mass = sum(
            score for lesson, score in scores.items() if not out_degree[lesson]
        )
        contributions = dict.fromkeys(lessons, dangling_mass / len(lessons))
        for source, target in transitions:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            lesson: 0.15 / len(lessons) + 0.85 * contributions[lesson]
            for lesson in lessons
        }
    return [
        (lesson, in_degree[lesson], pytest.approx(scores[lesson], rel=1e-10))
        for lesson in lessons
    ]


def test_lesson_ranks_match_reference_pagerank(spark, awkward_dir):
    expected = reference_pagerank(
        query_duckdb_rows(awkward_dir, DEDUP_LATEST_COMPLETION_SQL)
    )
    assert collect_sorted_rows(lesson_flow_rank(spark, awkward_dir)) == expected


def test_pagerank_redistributes_dangling_node_scores(spark):
    paths = {1: [1, 2, 3], 2: [1, 3, 4], 3: [5], 4: [6, 7, 7, 6, 7, 2]}
    records = [
        (user * 10 - day, user, lesson, march(day))
        for user, lessons in paths.items()
        for day, lesson in enumerate(lessons, start=1)
    ]
    records += [
        (completion_id, 5, lesson, march(1))
        for lesson, completion_id in enumerate([2**62, -(2**40), 0, 2**30])
    ]
    assert collect_sorted_rows(
        lesson_centrality(make_df(spark, COMPLETIONS_SCHEMA, records))
    ) == reference_pagerank(records)


def test_pagerank_scores_are_never_broadcast(spark, monkeypatch):
    plans, materialize = [], graph.materialize

    def materialize_spy(df, purpose):
        plans.append(get_executed_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    records = [
        (completion_id, 1, completion_id % 4, march(completion_id))
        for completion_id in range(1, 10)
    ]
    ranks_df = lesson_centrality(
        make_df(spark, COMPLETIONS_SCHEMA, records), iterations=2
    )
    assert len(plans) == 4 and not any(
        "Broadcast" in plan for plan in [*plans, get_executed_plan(ranks_df)]
    )
    assert collect_sorted_rows(ranks_df) == [
        (lesson, 2, pytest.approx(0.25)) for lesson in range(4)
    ]


def test_connected_components_converge_quickly_on_chains_and_stars(spark, monkeypatch):
    nodes = random.Random(3).sample(range(-2000, 2000), 1500)
    chain = nodes[:1000]
    star = sorted(nodes[1000:1498])
    pair = nodes[1498:]
    edges = [*pairwise(chain), *((star[-1], leaf) for leaf in star[:-1]), pair]
    edges_df = make_df(
        spark, columns(high=LONG, low=LONG), [(max(edge), min(edge)) for edge in edges]
    )

    iterations, large_star = [], graph._large_star
    monkeypatch.setattr(
        graph, "_large_star", lambda df: iterations.append(1) or large_star(df)
    )
    with overridden(spark, NO_COALESCE_CONF):
        components = collect_sorted_rows(graph.connected_components(edges_df))
    assert components == sorted(
        (node, min(group)) for group in (chain, star, pair) for node in group
    )
    assert 1 <= len(iterations) <= 12


def test_shared_key_group_of_n_produces_n_minus_one_edges(spark):
    rosters_df = make_df(
        spark,
        ROSTERS_SCHEMA,
        [(subscription_id, 7) for subscription_id in range(500)] * 2,
    )
    assert (
        graph.build_shared_key_edges(rosters_df, ["user_id"], "subscription_id").count()
        == 499
    )


def test_duplicate_accounts_require_matching_name_roster_and_completion(spark):
    # Synthetic accounts: 1-2 and 2-3 are linked; 4, 5 and 6 each fail one of the three match criteria.
    names = ["Kim", "Kim", "Kim", "Kim", "Kim", "kim"]
    learners_df = make_df(
        spark,
        LEARNERS_SCHEMA,
        [(user, name, "") for user, name in enumerate(names, start=1)],
    )
    rosters_df = make_df(
        spark,
        ROSTERS_SCHEMA,
        [(1, 1), (1, 2), (2, 2), (2, 3), (3, 4), (3, 5), (1, 5), (1, 6)],
    )
    completions = [
        (1, 7, 1),
        (2, 7, 1),
        (2, 8, 1),
        (3, 8, 1),
        (4, 7, 1),
        (5, 7, 2),
        (5, 7, 2),
        (6, 7, 1),
    ]
    records = [
        (completion_id, user, lesson, march(day))
        for completion_id, (user, lesson, day) in enumerate(completions)
    ]
    duplicates_df = find_duplicate_accounts(
        learners_df, rosters_df, make_df(spark, COMPLETIONS_SCHEMA, records)
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, "Kim", 1, 3),
        (2, "Kim", 1, 3),
        (3, "Kim", 1, 3),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_duplicate_account_groups_match_pairwise_comparison(spark, tmp_path, seed):
    rng, users = random.Random(seed), range(120)
    completions = [
        (user, rng.randrange(30), march(rng.choice([1, 2])))
        for user in [*users, *users, *[7] * 20]
    ]
    data_dir = write_tables(
        tmp_path,
        learners=[(user, rng.choice("ab"), "") for user in users],
        report_rosters=[
            (rng.randrange(12), user) for user in [*users, *users, *[7] * 20]
        ],
        lesson_completions=[
            (completion_id, *completion)
            for completion_id, completion in enumerate(completions)
        ],
    )
    groups_df = duplicate_account_groups(spark, data_dir)
    assert 5 < groups_df.select("person_id").distinct().count() < 40
    assert_matches_sql(groups_df, data_dir, DUPLICATE_ACCOUNT_GROUPS_SQL)
