"""Item-to-item track recommendations based on co-occurrence in listeners' play sequences.

The model is stored as two tables, so training and scoring are fully distributed, and no listener
is ever scored against the whole catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.codes import Codes
from playtrail.operators.joins import with_shuffle_hint
from playtrail.operators.ranking import with_global_row_number, top_n_per_group
from playtrail.plans.affinity import listener_tracks
from playtrail.plans.sessions import neighbouring_tracks
from playtrail.session import scale_tasks_for
from playtrail.sources.scratch import ScratchDir, materialize
from playtrail.sources.warehouse import Warehouse

_RULES = "recommender_rules"
_POPULARITY = "recommender_popularity"
_LISTENER_TRACK_KEY = ["listener_id", "track_id"]

# Pseudo-count added to each track's listener count, which lowers the confidence of rules from small samples.
_CONFIDENCE_SMOOTHING = 5


def _ranking_order() -> list[Column | str]:
    return [F.desc("score"), "track_id"]


@dataclass(frozen=True)
class Recommender:
    """Association-rule recommender with a popularity fallback.

    ``rules`` holds the smoothed fraction of a track's listeners who played a given neighbour close to it.
    ``popularity`` ranks all tracks by listener count, and is used when the rules yield too few candidates.
    """

    rules: DataFrame
    popularity: DataFrame

    @classmethod
    def train(
        cls,
        plays: DataFrame,
        window_size: int = 3,
        min_listeners: int = 2,
        min_confidence: float = 0.05,
    ) -> Recommender:
        """Mine rules with enough support and confidence from tracks at most ``window_size`` plays apart."""
        with scale_tasks_for(plays), ScratchDir(plays.sparkSession) as scratch:
            codes = Codes.of(plays, "track_id", scratch)
            plays = scratch.keep(codes.encode(plays, "track_id"))
            listener_counts = scratch.keep(
                listener_tracks(plays)
                .groupBy("track_id")
                .agg(F.count("*").alias("listeners"))
            )
            popularity = with_global_row_number(
                codes.decode(listener_counts, "track_id"),
                [F.desc("listeners"), "track_id"],
                "place",
            )
            # Support is symmetric, so count each pair once and then emit both directions.
            both_directions = "stack(2, track_id, neighbour_id, neighbour_id, track_id) AS (track_id, neighbour_id)"
            rules = (
                neighbouring_tracks(plays, window_size)
                .filter("track_id < neighbour_id")
                .groupBy("track_id", "neighbour_id")
                .agg(F.count_distinct("listener_id").alias("support"))
                .filter(F.col("support") >= min_listeners)
                .selectExpr(both_directions, "support")
                .join(with_shuffle_hint(listener_counts), "track_id")
                .selectExpr(
                    "track_id",
                    "neighbour_id",
                    f"support / (listeners + {_CONFIDENCE_SMOOTHING}) AS confidence",
                )
                .filter(F.col("confidence") >= min_confidence)
            )
            return cls(
                materialize(codes.decode(rules, "neighbour_id", "track_id")), popularity
            )

    def save(self, warehouse: Warehouse) -> None:
        """Save the model as two warehouse tables."""
        warehouse.replace_tables({_RULES: self.rules, _POPULARITY: self.popularity})

    @classmethod
    def load(cls, warehouse: Warehouse) -> Recommender:
        """Load the most recently saved model."""
        return cls(warehouse.read(_RULES), warehouse.read(_POPULARITY))

    def recommend(self, plays: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unplayed tracks known to the model for every listener in ``plays``.

        A track's ``score`` sums the confidence of the rules that recommend it, each weighted by the listener's
        log play count for the antecedent track. Fallback tracks get negative scores, ordered by popularity.
        """
        with scale_tasks_for(plays), ScratchDir(plays.sparkSession) as scratch:
            played = scratch.keep(listener_tracks(plays))
            rule_candidates = scratch.keep(self._most_voted(played, k, scratch))
            return materialize(self._filled_up(played, rule_candidates, k))

    def _most_voted(self, played: DataFrame, k: int, scratch: ScratchDir) -> DataFrame:
        codes = Codes.of(self.rules, "neighbour_id", scratch)
        # Use integer votes so that sums, and therefore ties, do not depend on aggregation order.
        votes = played.join(
            with_shuffle_hint(codes.encode(self.rules, "neighbour_id")), "track_id"
        ).selectExpr(
            "listener_id",
            "neighbour_id AS track_id",
            "bigint(1e9 * confidence * log1p(plays)) AS vote",
        )
        unplayed = (
            votes.unionByName(
                codes.encode(played, "track_id"), allowMissingColumns=True
            )
            .groupBy(*_LISTENER_TRACK_KEY)
            .agg(F.expr("sum(vote) / 1e9 AS score"), F.count("plays").alias("heard"))
            .filter("heard = 0")
        )
        return codes.decode(
            top_n_per_group(unplayed, ["listener_id"], _ranking_order(), k).select(
                *_LISTENER_TRACK_KEY, "score"
            ),
            "track_id",
        )

    def _filled_up(
        self, played: DataFrame, rule_candidates: DataFrame, k: int
    ) -> DataFrame:
        fallback_listeners = (
            played.unionByName(rule_candidates, allowMissingColumns=True)
            .groupBy("listener_id")
            .agg(F.count("plays").alias("heard"), F.count("score").alias("found"))
            .filter(F.col("found") < k)
        )
        fallback_candidates = (
            fallback_listeners.selectExpr(
                "listener_id", f"explode(sequence(1, heard + {k})) AS place"
            )
            .join(self.popularity, "place")
            .join(with_shuffle_hint(played), _LISTENER_TRACK_KEY, "left_anti")
            .selectExpr(*_LISTENER_TRACK_KEY, "-1 / listeners AS score")
        )
        candidates = (
            rule_candidates.unionByName(fallback_candidates)
            .groupBy(*_LISTENER_TRACK_KEY)
            .agg(F.max("score").alias("score"))
        )
        ranked = top_n_per_group(candidates, ["listener_id"], _ranking_order(), k)
        return ranked.select("listener_id", "rank_no", "track_id", "score")
