"""Tests that compare the approximate queries with exact results."""

from __future__ import annotations

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from playtrail.queries.affinity import approx_similar_listeners
from playtrail.queries.behaviour import TRANSITION_COUNTS_SQL, track_flow_rank
from playtrail.queries.estimates import (
    approx_feed_delay_quantiles,
    approx_period_distincts,
)
from playtrail.queries.sql import FACT_SQL, FEED_ITEMS_SQL
from tests.builders import collect_sorted_rows, utc, write_tables
from tests.sql_comparison import fetch_sql_rows


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        f"""WITH {FACT_SQL}
            SELECT start_date, end_date, count(played_at),
                   count(DISTINCT listener_id), count(DISTINCT track_id), count(DISTINCT artist_id)
            FROM (SELECT DISTINCT start_date, end_date FROM report_requests WHERE start_date <= end_date)
            LEFT JOIN fact ON played_at::DATE BETWEEN start_date AND end_date GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, exact in zip(
        collect_sorted_rows(approx_period_distincts(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        f"""WITH {FEED_ITEMS_SQL}
            SELECT fetched_at::DATE, list_sort(list((epoch_us(fetched_at) - epoch_us(played_at)) / 1e6))
            FROM (SELECT DISTINCT ON (listener_id, played_at) * FROM items ORDER BY seq) GROUP BY ALL ORDER BY ALL""",
    )
    estimated_rows = collect_sorted_rows(approx_feed_delay_quantiles(spark, folder))
    for (day, count, *quantiles), (expected_day, delays) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert (day, count) == (expected_day, len(delays))
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


@pytest.fixture
def like_minded_folder(tmp_path):
    """Write plays for five listener clusters; everyone plays one shared track and a sample of their cluster's tracks."""
    rng = Random(1)
    plays = [
        (listener_id, utc("2024-01-01") + timedelta(minutes=minute), track_id)
        for listener_id in range(100)
        for minute, track_id in enumerate(
            [
                "hit",
                "hit",
                None,
                *(
                    f"{listener_id % 5}-{n}"
                    for n in rng.sample(range(40), rng.randint(17, 35))
                ),
            ]
        )
    ]
    return write_tables(tmp_path, plays=plays)


@pytest.mark.parametrize("tables", ["like_minded_folder", "sample_folder"])
def test_similar_listeners_match_exact_jaccard_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = fetch_sql_rows(
        data_dir,
        """WITH sets AS (
               SELECT listener_id, track_id, count(*) OVER (PARTITION BY listener_id) AS size
               FROM plays WHERE track_id IS NOT NULL GROUP BY listener_id, track_id QUALIFY size >= 20)
           SELECT a.listener_id, b.listener_id, count(*), count(*) / (a.size + b.size - count(*)) AS similarity
           FROM sets a JOIN sets b USING (track_id) WHERE a.listener_id < b.listener_id
           GROUP BY a.listener_id, b.listener_id, a.size, b.size HAVING similarity >= 0.5""",
    )
    assert exact_rows
    assert collect_sorted_rows(approx_similar_listeners(spark, data_dir)) == sorted(
        exact_rows
    )


def test_flow_rank_is_within_one_percent_of_converged_page_rank(spark, folder):
    sources, targets, weights = zip(*fetch_sql_rows(folder, TRANSITION_COUNTS_SQL))
    node_ids = {
        track: index for index, track in enumerate(sorted({*sources, *targets}))
    }
    sources, targets, num_nodes = (
        [node_ids[track] for track in sources],
        [node_ids[track] for track in targets],
        len(node_ids),
    )
    in_weights = np.bincount(targets, weights, num_nodes)
    out_weights = np.bincount(sources, weights, num_nodes)
    expected_scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(200):
        contributions = 0.85 * np.bincount(
            targets,
            expected_scores[sources] * weights / out_weights[sources],
            num_nodes,
        )
        expected_scores = contributions + (1 - contributions.sum()) / num_nodes

    tracks, in_counts, out_counts, scores = zip(
        *collect_sorted_rows(track_flow_rank(spark, folder))
    )
    assert (tracks, in_counts, out_counts) == (
        tuple(node_ids),
        tuple(in_weights),
        tuple(out_weights),
    )
    assert scores == pytest.approx(expected_scores, rel=0.01)
    assert sum(scores) == pytest.approx(1, abs=1e-9)
