"""Tests for the models on held-out plays and with insufficient training data."""

from __future__ import annotations
from datetime import timedelta

import numpy as np
import pytest
from playtrail.models.recommendations import Recommender
from playtrail.sources.warehouse import read_table
from tests.builders import make_df, collect_sorted_rows, utc

BEFORE_CUTOFF_FILTER = "played_at < TIMESTAMP '2024-02-15 00:00:00+07:00'"


def test_recommender_ranks_unplayed_tracks_by_popularity_without_association_rules(
    spark,
):
    histories = {1: ["a", "b", "c"], 2: ["c"], 3: ["b", None], 4: [None]}
    rows = [
        (listener_id, utc("2024-01-01") + timedelta(days=n), track)
        for listener_id in histories
        for n, track in enumerate(histories[listener_id])
    ]
    plays = make_df(spark, "plays", rows)
    recommendations = collect_sorted_rows(
        Recommender.train(plays).recommend(plays), "listener_id", "rank_no", "track_id"
    )
    assert recommendations == [(2, 1, "b"), (2, 2, "a"), (3, 1, "c"), (3, 2, "a")]
