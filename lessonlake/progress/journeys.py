"""Learner journey analytics: running progress and lesson funnels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from lessonlake.functions.text import is_filled
from lessonlake.functions.times import seconds_between
from lessonlake.operators.median import exact_median
from lessonlake.operators.sequences import first_n_per_key, funnel_stages
from lessonlake.progress.scoring import (
    SCORING_ACTIONS,
    MAX_PROGRESS,
    action_points,
    cap_progress,
    scored_actions,
)
from lessonlake.sources.scratch import stage
from lessonlake.store.layouts import LEARNER_LESSON_KEY

# Maps each funnel action, in stage order, to the name of its count column.
FUNNEL = {"init": "opened", "run": "ran", "query": "queried", "validate": "validated"}

_ACTIONS_TO_FULL_PROGRESS = math.ceil(
    MAX_PROGRESS / min(points for points, _ in SCORING_ACTIONS.values())
)


def compute_running_progress(activity: DataFrame) -> DataFrame:
    """Return each scoring action with its running progress, points gained and whether it was the first to reach 100.

    Even the lowest-scoring actions reach the cap of 100 within `_ACTIONS_TO_FULL_PROGRESS` actions, so
    the running sum only needs that many rows per learner and lesson. All later rows stay at 100.
    """
    actions = (
        scored_actions(activity)
        .select("seq", *LEARNER_LESSON_KEY, action_points().alias("points"))
        .distinct()
    )
    running_sum = F.sum("points").over(
        Window.partitionBy(*LEARNER_LESSON_KEY).orderBy("seq")
    )
    early_progress = first_n_per_key(
        actions, LEARNER_LESSON_KEY, ["seq"], _ACTIONS_TO_FULL_PROGRESS, "place"
    ).select(
        "seq",
        cap_progress(running_sum).alias("after"),
        cap_progress(running_sum - col("points")).alias("before"),
    )
    return (
        actions.join(early_progress, "seq", "left")
        .fillna(MAX_PROGRESS, ["before", "after"])
        .selectExpr(
            "seq",
            *LEARNER_LESSON_KEY,
            "after AS progress_after",
            "after - before AS points_gained",
            f"before < {MAX_PROGRESS} AND after = {MAX_PROGRESS} AS reached_full",
        )
    )


def compute_lesson_funnel(activity: DataFrame, lessons: DataFrame) -> DataFrame:
    """Compute the learner count at each `FUNNEL` stage and the median completion time for each catalog lesson."""
    events = (
        activity.filter(is_filled("username"))
        .select(*LEARNER_LESSON_KEY, "seq", "ts", "action")
        .dropna()
    )
    stage_events = funnel_stages(events, LEARNER_LESSON_KEY, "seq", "action", [*FUNNEL])

    def get_stage_ts(stage_number: int) -> Column:
        return F.max(when(col("stage") == stage_number, col("ts")))

    journeys = stage(
        stage_events.groupBy(*LEARNER_LESSON_KEY)
        .agg(
            F.max("stage").alias("stages"),
            seconds_between(get_stage_ts(1), get_stage_ts(len(FUNNEL))).alias(
                "seconds"
            ),
        )
        .drop("username")
    )
    stage_counts = journeys.groupBy("lesson_id").agg(
        *[
            count_if(col("stages") >= number).alias(name)
            for number, name in enumerate(FUNNEL.values(), start=1)
        ]
    )
    return (
        lessons.select("lesson_id")
        .join(stage_counts, "lesson_id", "left")
        .join(
            exact_median(journeys, ["lesson_id"], "seconds", "median_seconds"),
            "lesson_id",
            "left",
        )
        .fillna(0, [*FUNNEL.values()])
    )
