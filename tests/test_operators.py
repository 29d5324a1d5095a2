"""Test the generic operators against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail.operators.graph import (
    connected_components,
    page_rank,
    bipartite_communities,
)
from playtrail.operators.merge import rows_to_insert, upsert
from playtrail.operators.nearest import top_k_similar_sets
from playtrail.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_quantile_slices,
    with_island_numbers,
    with_running_aggregates,
)
from playtrail.operators.ranges import top_k_per_range, with_covering_blocks
from playtrail.operators.ranking import with_global_row_number
from playtrail.operators.similarity import similar_set_pairs
from playtrail.session import session_settings
from tests.builders import make_df, collect_sorted_rows
from tests.task_log import watched_tasks

KEYS = st.integers(0, 9)
VALUES = st.tuples(st.none() | st.integers(0, 2), st.none() | st.integers(0, 2))


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.dictionaries(KEYS, VALUES, min_size=3),
    st.lists(st.tuples(KEYS, VALUES), min_size=12),
)
def test_insert_and_upsert_match_row_by_row_load(spark, existing, batch):
    inserted = dict(existing)
    upserted = dict(existing)
    for key, (immutable_value, mutable_value) in batch:
        inserted.setdefault(key, (immutable_value, mutable_value))
        upserted[key] = (inserted[key][0], mutable_value)

    def to_sorted_rows(records):
        return sorted((key, *values) for key, values in records.items())

    schema = "id INT, fixed INT, moving INT"
    target_df = make_df(spark, schema, to_sorted_rows(existing))
    source_df = make_df(
        spark,
        f"{schema}, seq INT",
        [(key, *values, seq) for seq, (key, values) in enumerate(batch)][::-1],
    )
    assert collect_sorted_rows(
        target_df.union(
            rows_to_insert(target_df, source_df, ["id"], ["seq"]).drop("seq")
        )
    ) == to_sorted_rows(inserted)
    assert collect_sorted_rows(
        upsert(target_df, source_df, ["id"], ["moving"], ["seq"]).drop("merge_action")
    ) == to_sorted_rows(upserted)


@pytest.mark.parametrize(
    ("descending", "include_current"), [(False, True), (True, False)]
)
def test_running_aggregates_accumulate_across_slices(
    spark, descending, include_current
):
    rng = Random(1)
    rows = [
        (rng.choice([0, 0, 1, None]), step**3, rng.choice([None, *range(-5, 5)]))
        for step in range(-50, 250)
    ]
    result_df = with_running_aggregates(
        with_quantile_slices(
            make_df(spark, "id INT, step BIGINT, value INT", rows), "step", "part"
        ),
        ["id"],
        ["step"],
        F.col("part"),
        descending=descending,
        include_current=include_current,
        total=running_sum(F.col("value")),
        most=running_max(F.col("value")),
        least=running_min(F.col("value")),
    )
    expected, seen = [], defaultdict(list)
    for key, step, value in rows[::-1] if descending else rows:
        seen[key].append(value)
        values = [
            value
            for value in (seen[key] if include_current else seen[key][:-1])
            if value is not None
        ]
        expected.append(
            (
                step,
                key,
                sum(values),
                max(values, default=None),
                min(values, default=None),
            )
        )
    assert collect_sorted_rows(
        result_df, "step", "id", "total", "most", "least"
    ) == sorted(expected)
    assert (
        max(Counter(collect_sorted_rows(result_df, "part")).values()) < len(rows) / 10
    )


@pytest.mark.parametrize("max_gap", [0, 5])
def test_islands_split_only_when_gap_exceeds_max_gap(spark, max_gap):
    positions = sorted(Random(2).choices(range(-200, 200), k=120))
    expected_islands = np.cumsum([1, *(np.diff(positions) > max_gap)]).tolist()
    df = make_df(spark, "id INT, at BIGINT", [(1, position) for position in positions])
    numbered_df = with_island_numbers(df, ["id"], F.col("at"), max_gap, "island")
    assert collect_sorted_rows(numbered_df, "at", "island") == list(
        zip(positions, expected_islands)
    )


def test_global_row_number_is_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("id % 3 AS tied", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(df, [F.desc("tied"), "id"], "place")
    assert collect_sorted_rows(numbered_df, "place", "id") == list(
        enumerate(sorted(range(1000), key=lambda n: -(n % 3)), 1)
    )


def test_blocks_cover_every_range_exactly_once(spark):
    ranges = [(first, last) for first in range(-10, 30) for last in range(first, 30)]
    covered = defaultdict(list)
    block_counts = Counter()
    for first, last, level, block in collect_sorted_rows(
        with_covering_blocks(make_df(spark, "a INT, b INT", ranges), "a", "b", 3)
    ):
        covered[first, last] += range(block << level, (block + 1) << level)
        block_counts[first, last] += 1
    assert all(
        sorted(covered[first, last]) == list(range(first, last + 1))
        for first, last in ranges
    )
    assert max(block_counts.values()) <= 2 * 3 + 40 // 8


def test_top_k_per_range_finds_entry_outside_every_block_top_k(spark):
    counts = [(block, f"{block}-{n}", "", 3) for block in range(4) for n in range(50)]
    counts += [(block, "steady", "", 1) for block in range(4)]
    range_blocks = [
        (num_blocks, block) for num_blocks in (1, 3, 4) for block in range(num_blocks)
    ]
    top_k_df = top_k_per_range(
        make_df(
            spark, "block INT, entry_id STRING, entry_name STRING, plays BIGINT", counts
        ),
        make_df(spark, "blocks INT, block INT", range_blocks),
        block=["block"],
        range_key=["blocks"],
        length=1,
    )
    assert collect_sorted_rows(top_k_df, "blocks", "entry_id", "plays") == [
        (1, "0-0", 3),
        (3, "0-0", 3),
        (4, "steady", 4),
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(3).sample(range(10_000), 500)
    chain = nodes[:300]
    star = nodes[300:499]
    isolated_node = nodes[499]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (isolated_node, isolated_node),
        (chain[1], chain[0]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a INT, b INT", edges))
    ) == sorted(expected)


def test_page_rank_converges_with_hubs_dangling_nodes_and_rank_sinks(spark):
    rng, num_nodes = Random(4), 60
    weights = Counter(
        (rng.randrange(50), rng.choice([0, rng.randrange(58)])) for _ in range(400)
    )
    weights.update([*((0, node) for node in range(59)), (58, 59), (59, 58)])
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = make_df(
        spark,
        "source INT, target INT, weight BIGINT",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = [
        score for _, score in collect_sorted_rows(page_rank(edges_df), "node", "score")
    ]
    assert scores == pytest.approx(expected, rel=0.01)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def test_bipartite_communities_recovers_planted_partition_despite_hub(spark):
    rng = Random(5)
    edges = {(node, -1) for node in range(30)}
    edges |= {
        (10 * (peer % 3) + node, peer)
        for peer in range(90)
        for node in rng.sample(range(10), 7)
    }
    communities_df = bipartite_communities(
        make_df(
            spark, "node INT, peer INT, weight BIGINT", [(*edge, 1) for edge in edges]
        )
    )
    groups = collect_sorted_rows(
        communities_df.groupBy("community").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert groups == [(list(range(first, first + 10)),) for first in (0, 10, 20)]


def make_membership_df(spark, sets):
    return make_df(
        spark,
        "set_id INT, element INT",
        [(key, element) for key in sets for element in sets[key]],
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_nearest_sets(sets, k, min_shared):
    expected = []
    for key, elements in sets.items():
        candidates = [
            other
            for other in sets
            if other != key and len(elements & sets[other]) >= min_shared
        ]
        neighbors = sorted(
            candidates, key=lambda other: -jaccard(elements, sets[other])
        )[:k]
        for rank_no, other in enumerate(neighbors, 1):
            expected.append(
                (
                    key,
                    rank_no,
                    other,
                    len(elements & sets[other]),
                    jaccard(elements, sets[other]),
                )
            )
    return expected


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_top_k_similar_sets_matches_brute_force(spark, min_shared):
    rng = Random(6)
    sets = {
        key: {
            int(rng.paretovariate(0.4)) % 150
            for _ in range(rng.choice([0, 1, 2, 4, 8, 30, 200]))
        }
        | {-1}
        for key in range(120)
    }
    sets |= {key: {-1, -2} for key in range(120, 150)} | {
        150: {900, 901},
        151: set(range(900, 1000)),
    }
    assert collect_sorted_rows(
        top_k_similar_sets(make_membership_df(spark, sets), 3, min_shared)
    ) == brute_force_nearest_sets(sets, 3, min_shared)


def test_top_k_similar_sets_avoids_task_skew_on_frequent_elements(spark):
    rng = Random(7)
    sets = {
        key: {-1, -2, *rng.sample(range(24), 3), 100 + key // 3} for key in range(1500)
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}), watched_tasks(
        spark
    ) as tasks:
        nearest_df = top_k_similar_sets(make_membership_df(spark, sets), 5)
    assert collect_sorted_rows(nearest_df) == brute_force_nearest_sets(sets, 5, 2)
    assert max(task.produced for task in tasks) < len(sets) ** 2 / 4


def test_similar_set_pairs_finds_all_pairs_at_threshold(spark):
    sets = {}
    for pair in range(100):
        sets[2 * pair] = {-1, *range(100 * pair, 100 * pair + 20)}
        sets[2 * pair + 1] = {-1, *range(100 * pair + 7, 100 * pair + 27)}
    sets |= {200: sets[0], 201: sets[0], 202: {1, 2}, 203: {1, 2}}
    expected = {
        (left, right, len(sets[left] & sets[right]), jaccard(sets[left], sets[right]))
        for left, right in combinations(range(202), 2)
        if jaccard(sets[left], sets[right]) >= 0.5
    }
    actual = collect_sorted_rows(
        similar_set_pairs(make_membership_df(spark, sets), threshold=0.5, min_size=20)
    )
    assert actual == sorted(expected)
    assert (200, 201, 21, 1.0) in actual


def test_similar_set_pairs_has_no_false_positives_when_all_sets_overlap(spark):
    sets = {key: {*range(-12, 0), *range(8 * key, 8 * key + 8)} for key in range(3000)}
    sets[3000] = sets[0] | {-13}
    assert collect_sorted_rows(
        similar_set_pairs(make_membership_df(spark, sets), threshold=0.5, min_size=20)
    ) == [(0, 3000, 20, 20 / 21)]
