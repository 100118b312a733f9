"""Predicting whether a session ends in a purchase from what it did before."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from tillroll.functions.measures import total
from tillroll.functions.times import gap_seconds
from tillroll.operators.dedup import summarize_clean_events
from tillroll.operators.ordered import LookBack, sum_before
from tillroll.schemas import CART, PURCHASE, REMOVAL, VIEW
from tillroll.scratch import materialize

log = logging.getLogger(__name__)

_ACTIONS = {"views": VIEW, "carts": CART, "removals": REMOVAL}


@dataclass(frozen=True)
class PurchaseScores:
    """``rows`` has ``user_session``, ``purchased`` and ``probability``. The area needs both outcomes."""

    rows: DataFrame
    area_under_roc: float | None


def score_sessions(events: DataFrame, cutoff: datetime) -> PurchaseScores:
    """Fit a logistic regression on the sessions that start before ``cutoff``, and score the others."""
    sessions = materialize(build_session_features(events))
    is_earlier = col("started") < lit(cutoff)
    sizes = {
        (earlier, bought): n
        for earlier, bought, n in sessions.groupBy(is_earlier, "purchased")
        .count()
        .collect()
    }

    buyers = sizes.get((True, True), 0)
    browsers = sizes.get((True, False), 0)
    if buyers and browsers:
        probability = _fitted_probability(sessions.filter(is_earlier))
    else:
        probability = lit((buyers + 1) / (buyers + browsers + 2))
    scored = sessions.filter(~is_earlier).select(
        "user_session", "purchased", probability.alias("probability")
    )

    area = None
    if (False, True) in sizes and (False, False) in sizes:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        area = evaluator.evaluate(
            scored.withColumn("label", col("purchased").cast("double"))
        )
    log.info("area under the ROC curve on the scored sessions: %s", area)
    return PurchaseScores(scored, area)


def build_session_features(events: DataFrame) -> DataFrame:
    """Per session: when it ``started``, whether it ``purchased``, and what it did strictly before that."""
    session = ["user_session"]
    time = col("event_time")

    def describe(rows: DataFrame, look_back: LookBack) -> DataFrame:
        kinds = {**_ACTIONS, "purchases": PURCHASE}
        rows = rows.groupBy(*session, time).agg(
            *(
                count_if(col("event_type") == kind).alias(name)
                for name, kind in kinds.items()
            )
        )
        rows = look_back(
            rows, session, ["event_time"], purchases_before=sum_before(col("purchases"))
        )
        usable = greatest("purchases", "purchases_before") == 0
        last_usable = F.max(when(usable, time))
        last_cart = F.max(when(usable & (col("carts") > 0), time))
        return rows.groupBy(*session).agg(
            F.min(time).alias("started"),
            (F.sum("purchases") > 0).alias("purchased"),
            *(total(when(usable, col(name))).alias(name) for name in _ACTIONS),
            coalesce(gap_seconds(last_usable, F.min(time)), lit(0.0)).alias("seconds"),
            coalesce(last_cart == last_usable, lit(False)).alias("ends_with_cart"),
        )

    return summarize_clean_events(
        events.filter(isnotnull("user_session")), session, describe
    )


def _fitted_probability(training: DataFrame) -> Column:
    """The fitted model as a plain expression, which scores rows inside generated code."""
    views, carts, removals = map(col, _ACTIONS)
    amounts = [
        views,
        carts,
        removals,
        greatest(carts - removals, lit(0)),
        col("seconds"),
    ]
    flags = [carts > 0, views + carts + removals == 0, col("ends_with_cart")]
    features = [*map(log1p, amounts), *(flag.cast("double") for flag in flags)]

    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("purchased").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    # Rounding removes the last digits, which depend on the order in which tasks are summed.
    terms = (
        round(float(weight), 4) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 4)))))
