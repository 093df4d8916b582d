"""Predicting, from a learner's first actions and earlier progress, whether they will pass a lesson."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    stddev_pop,
    substring,
)

from lessonlake.functions.text import sha256
from lessonlake.functions.times import seconds_between
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.operators.sequences import first_n_per_key
from lessonlake.progress.scoring import MAX_PROGRESS, filter_attributed_actions
from lessonlake.sources.scratch import stage
from lessonlake.store.layouts import LEARNER_LESSON_KEY

log = logging.getLogger(__name__)

INITIAL_ACTION_COUNT = 3
HELD_OUT_DIGITS = ("0", "1", "2", "3")

_COUNTED_ACTIONS = ("save", "run", "query", "query_failed", "validate_failed", "reset")
_OUTPUT_COLUMNS = (*LEARNER_LESSON_KEY, "completed", "held_out")
_PRIOR_ROWS = 100
_PRIMARY_FEATURE = "mean_progress"
_PRIMARY_FEATURE_SCALE = 10
_MIN_STDDEV = 1e-9
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class Prediction:
    """Scores for every attempt, and their area under the ROC curve on the held-out ones.

    That area is None unless both outcomes occur among them.
    """

    scores: DataFrame
    held_out_auc: float | None


def build_attempt_features(activity: DataFrame, progress: DataFrame) -> DataFrame:
    """One row per learner and lesson that is still open after its first actions: features and `completed`.

    The features see only those first actions and the stored progress, so they are known in time for a
    tutor to step in. Whole learners are `held_out`, by a digest of their name.
    """
    actions = filter_attributed_actions(activity).select(
        *LEARNER_LESSON_KEY, "seq", "ts", "action"
    )
    passed = (
        actions.filter(col("action") == "validate")
        .selectExpr(*LEARNER_LESSON_KEY, "true AS completed")
        .distinct()
    )
    openings = (
        first_n_per_key(
            actions.distinct(),
            LEARNER_LESSON_KEY,
            ["seq"],
            INITIAL_ACTION_COUNT,
            "place",
        )
        .groupBy(*LEARNER_LESSON_KEY)
        .agg(
            expr(
                f"count(*) = {INITIAL_ACTION_COUNT} AND count_if(action = 'validate') = 0 AS still_open"
            ),
            *[
                count_if(col("action") == action).alias(f"early_{action}")
                for action in _COUNTED_ACTIONS
            ],
            log1p(seconds_between(F.min("ts"), F.max("ts"))).alias(
                "log_opening_seconds"
            ),
        )
        .filter("still_open")
        .drop("still_open")
    )
    share = col("lesson_progress") / MAX_PROGRESS
    history = progress.groupBy("username").agg(
        avg(share).alias("mean_progress"),
        log1p(count(share)).alias("log_lessons_started"),
    )
    return (
        skew_lookup_join(
            openings.join(passed, list(LEARNER_LESSON_KEY), "left"),
            history,
            ["username"],
            count_on=actions,
        )
        .withColumns(
            {
                "is_newcomer": col("mean_progress").isNull().cast("int"),
                "completed": col("completed").isNotNull(),
                "held_out": substring(sha256(col("username")), 1, 1).isin(
                    *HELD_OUT_DIGITS
                ),
            }
        )
        .fillna(0)
    )


def predict_completion(activity: DataFrame, progress: DataFrame) -> Prediction:
    """Fit a logistic regression to the attempts that are not held out, and score every attempt.

    If the training attempts don't show both outcomes, every score is their smoothed pass rate.
    """
    attempts = stage(build_attempt_features(activity, progress))
    tally = attempts.groupBy("held_out", "completed").count().collect()
    counts = {(held_out, completed): size for held_out, completed, size in tally}
    passes = counts.get((False, True), 0)
    failures = counts.get((False, False), 0)
    if passes and failures:
        attempts = _with_lesson_effect(attempts, passes / (passes + failures))
        score = _fit_logistic_regression(
            attempts.filter(~col("held_out")), passes + failures
        )
    else:
        score = lit((passes + 1) / (passes + failures + 2))
    scores = attempts.select(*_OUTPUT_COLUMNS, score.alias("score"))

    auc = None
    if (True, True) in counts and (True, False) in counts:
        held_out = scores.filter("held_out").selectExpr(
            "score", "double(completed) AS label"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(held_out)
    log.info(
        "Trained on %d attempts; held-out area under the ROC curve: %s",
        passes + failures,
        auc,
    )
    return Prediction(scores, auc)


def _with_lesson_effect(attempts: DataFrame, pass_rate: float) -> DataFrame:
    """Add how far the lesson's pass rate in training lies from the overall one, after `_PRIOR_ROWS` average rows."""
    effect = (count_if("completed") - count("*") * pass_rate) / (
        count("*") + _PRIOR_ROWS
    )
    lessons = (
        attempts.filter(~col("held_out"))
        .groupBy("lesson_id")
        .agg(effect.alias("lesson_effect"))
    )
    return skew_lookup_join(attempts, stage(lessons), ["lesson_id"]).fillna(0)


def _fit_logistic_regression(training: DataFrame, size: int) -> Column:
    """The fitted probability as a plain expression, which scores inside generated code.

    Coefficients are pulled towards 0 with the weight of `_PRIOR_ROWS` rows, but hardly that of the mean
    progress, which is scaled up to escape it. So with little to learn from, the model stays close to
    ranking learners by their earlier progress.
    """
    raw = [
        col(_PRIMARY_FEATURE),
        *[
            col(name)
            for name in training.columns
            if name not in (*_OUTPUT_COLUMNS, _PRIMARY_FEATURE)
        ],
    ]
    scales = [
        1 / spread if spread > _MIN_STDDEV else 0.0
        for spread in training.agg(*map(stddev_pop, raw)).first()
    ]
    scales[0] *= _PRIMARY_FEATURE_SCALE
    features = [feature * scale for feature, scale in zip(raw, scales, strict=True)]

    vector = array_to_vector(array(*features)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(features)}}
    )
    learner = LogisticRegression(
        regParam=_PRIOR_ROWS / size,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = learner.fit(training.select(vector, expr("double(completed) AS label")))
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
