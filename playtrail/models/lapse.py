"""Churn model that predicts which active listeners will have no plays in the next four weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, local_date
from playtrail.sources.scratch import ScratchDir

# Window length for both activity (any play before the cutoff) and lapse (no plays from the cutoff onward).
HORIZON_DAYS = 28

# Aggregates over daily activity, where ``age`` is 1 for the day before the cutoff. Only ages above 0 contribute.
_FEATURE_EXPRS = (
    "min(if(age > 0, age, NULL))",
    "max(age)",
    "count_if(age > 0)",
    *(f"count_if(age BETWEEN 1 AND {days})" for days in (7, 14, 28, 56, 112)),
    "sum(if(age BETWEEN 1 AND 28, plays, 0))",
)


def daily_activity(
    plays: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Count plays per listener and local date. This is the model's only input."""
    grouped = plays.groupBy(
        "listener_id", local_date("played_at", offset_hours).alias("played_date")
    )
    return grouped.agg(F.count("*").alias("plays"))


def _build_snapshots(activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build the features (``inputs``) and label (``lapsed``) for the listeners active before each cutoff."""
    date_literals = ", ".join(f"DATE '{cutoff}'" for cutoff in cutoffs)
    return (
        activity.selectExpr("*", f"explode(array({date_literals})) AS cutoff")
        .withColumn("age", F.datediff("cutoff", "played_date"))
        .groupBy("listener_id", "cutoff")
        .agg(
            F.expr(
                f"sum(if(age BETWEEN 1 AND {HORIZON_DAYS}, plays, 0)) AS recent_plays"
            ),
            F.expr(
                f"array({', '.join(f'log1p({feature})' for feature in _FEATURE_EXPRS)}) AS inputs"
            ),
            F.expr(f"count_if(age <= 0 AND age > -{HORIZON_DAYS}) = 0 AS lapsed"),
        )
        .filter("recent_plays > 0")
    )


def _with_feature_vector(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("features", array_to_vector("inputs"))


def train_lapse_model(
    activity: DataFrame, cutoff: date, num_snapshots: int = 6
) -> LogisticRegressionModel:
    """Fit a logistic regression on ``num_snapshots`` earlier cutoffs whose labels were all known by ``cutoff``."""
    spark = activity.sparkSession
    training_cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS + i * HORIZON_DAYS // 2)
        for i in range(num_snapshots)
    ]
    history = activity.filter(f"played_date < DATE '{cutoff}'")
    labeled = _build_snapshots(history, training_cutoffs).selectExpr(
        "inputs", "double(lapsed) AS label"
    )
    # Add one all-zero example per class so the fit is defined even if the history is too short to contain both.
    prior = spark.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(_FEATURE_EXPRS)})", "double(id)"
    )
    with ScratchDir(spark) as scratch:
        # Use a new session: the model references its session, which is not serializable once it has observed metrics.
        training_df = spark.newSession().read.parquet(
            *scratch.keep(labeled.union(prior)).inputFiles()
        )
        return LogisticRegression(regParam=0.001, tol=1e-5).fit(
            _with_feature_vector(training_df)
        )


def predict_lapses(
    model: LogisticRegressionModel, activity: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``lapse_probability`` for listeners active before ``cutoff``, using only pre-cutoff activity.

    ``lapsed`` is the observed outcome from the cutoff onward, included for model evaluation.
    """
    predictions = model.transform(
        _with_feature_vector(_build_snapshots(activity, [cutoff]))
    )
    probability = F.get(vector_to_array("probability"), 1)
    return predictions.select(
        "listener_id", "recent_plays", probability.alias("lapse_probability"), "lapsed"
    )
