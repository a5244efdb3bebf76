"""Predict churn, repeat purchases and spend for each buyer.

Each model is trained on an earlier period with known outcomes, and scores buyers using only their history.
The actual outcome, as far as the orders cover it, is returned alongside each prediction for evaluation.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    log,
    log1p,
    row_number,
    when,
)

from tillroll.functions.money import count_sum, money_sum
from tillroll.models import linear
from tillroll.operators.buyers import buyer_days, buyer_running_window
from tillroll.operators.sizing import reduce_by_key, task_count
from tillroll.sources.scratch import materialize

RECENT_DAYS = 90


def _build_buyer_profiles(
    orders: DataFrame, dates: Sequence[date], horizon_days: int, max_orders: int | None
) -> DataFrame:
    """Aggregate each existing buyer's history at each ``as_of`` date, and their activity in the next ``horizon_days``.

    A visit is a day with at least one order. The result is materialized because both training and scoring read it.
    """
    summarize = partial(
        _summarize_buyers, dates=dates, horizon_days=horizon_days, max_orders=max_orders
    )
    return materialize(
        reduce_by_key(
            orders, "user_id", summarize, task_count(orders, fan_out=len(dates))
        )
    )


def _summarize_buyers(
    orders: DataFrame, dates: Sequence[date], horizon_days: int, max_orders: int | None
) -> DataFrame:
    visits = buyer_days(orders, max_orders).withColumn(
        "as_of", explode(lit(list(dates)))
    )
    days_ago = datediff("as_of", "order_date")
    is_past, is_future = days_ago >= 0, days_ago < 0
    visits_through_horizon = visits.filter(days_ago >= -horizon_days)
    profiles = visits_through_horizon.groupBy("user_id", "as_of").agg(
        count_if(is_past).alias("visits"),
        count_if(days_ago.between(0, RECENT_DAYS - 1)).alias("recent_visits"),
        count_sum("orders", is_past).alias("orders"),
        money_sum("revenue", is_past).cast("double").alias("spend"),
        F.min(when(is_past, days_ago)).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        count_if(is_future).alias("future_visits"),
        money_sum("revenue", is_future).alias("future_spend"),
    )
    return profiles.filter(col("visits") > 0)


def _history_features() -> linear.Features:
    recency = col("recency_days")
    visits = col("visits")
    return {
        "log_recency": log1p(recency),
        "recency_years": recency / 365,
        "log_visits": log(visits),
        "has_returned": visits > 1,
        "log_active_span": log1p(col("tenure_days") - recency),
        "log_mean_order": log(col("spend") / col("orders")),
        "log_recent_visits": log1p("recent_visits"),
    }


def predict_churn(
    orders: DataFrame, train_date: date, score_date: date, horizon_days: int = 180
) -> DataFrame:
    """Predict the probability that each buyer as of ``score_date`` places no order in the next ``horizon_days``."""
    if train_date + timedelta(days=horizon_days) > score_date:
        raise ValueError("the outcome to learn from must be known by the scoring date")
    profiles = _build_buyer_profiles(
        orders, [train_date, score_date], horizon_days, max_orders=None
    )
    features = _history_features()
    churned = col("future_visits") == 0
    model = linear.fit(
        profiles.filter(col("as_of") == train_date),
        features,
        churned,
        "binomial",
        ridge=1e-3,
    )
    return profiles.filter(col("as_of") == score_date).select(
        "user_id",
        model.predict(features).alias("churn_probability"),
        churned.alias("churned"),
    )


def predict_spend(
    orders: DataFrame,
    as_of: date,
    horizon_days: int = 90,
    n_periods: int = 4,
    max_orders: int | None = None,
) -> DataFrame:
    """Predict each existing buyer's expected spend in the ``horizon_days`` after ``as_of``.

    Expected spend is mean spend per visit times expected visits. The target is the fraction of days with a
    visit, which stays bounded however much a buyer orders. Training uses the last ``n_periods`` periods of
    ``horizon_days`` each, so that no single season dominates.
    """
    dates = [as_of - timedelta(days=horizon_days * lag) for lag in range(n_periods + 1)]
    profiles = _build_buyer_profiles(orders, dates, horizon_days, max_orders)
    features = _history_features()
    visit_rate = col("future_visits") / horizon_days
    model = linear.fit(
        profiles.filter(col("as_of") < as_of),
        features,
        visit_rate,
        "binomial",
        ridge=1e-4,
    )
    expected_spend = (
        model.predict(features) * horizon_days * col("spend") / col("visits")
    )
    return profiles.filter(col("as_of") == as_of).select(
        "user_id",
        expected_spend.alias("predicted_spend"),
        col("future_spend").alias("actual_spend"),
    )


def _label_first_visits(orders: DataFrame, within_days: int) -> DataFrame:
    """Return each buyer's first visit, with ``came_back`` true if the next is at most ``within_days`` days later."""
    buyer_window = buyer_running_window("order_date")
    days_to_next_visit = datediff(lead("order_date").over(buyer_window), "order_date")
    visits = buyer_days(orders).withColumns(
        {
            "came_back": (days_to_next_visit <= within_days).eqNullSafe(True),
            "day_no": row_number().over(buyer_window),
        }
    )
    return visits.filter(col("day_no") == 1)


def predict_repeat_purchase(
    orders: DataFrame,
    train_period: tuple[date, date],
    score_period: tuple[date, date],
    within_days: int = 90,
) -> DataFrame:
    """Predict the probability of a second visit in ``within_days`` days, for buyers first seen in ``score_period``."""
    if train_period[1] + timedelta(days=within_days) >= score_period[0]:
        raise ValueError(
            "the outcome to learn from must be known before the first scored day"
        )
    in_train_period, in_score_period = (
        col("order_date").between(*period) for period in (train_period, score_period)
    )
    buyers = reduce_by_key(
        orders, "user_id", partial(_label_first_visits, within_days=within_days)
    )
    first_visits = materialize(buyers.filter(in_train_period | in_score_period))

    features = {"log_spend": log("revenue"), "ordered_twice": col("orders") > 1}
    model = linear.fit(
        first_visits.filter(in_train_period),
        features,
        col("came_back"),
        "binomial",
        ridge=1e-2,
    )
    return first_visits.filter(in_score_period).select(
        "user_id",
        col("order_date").alias("first_date"),
        model.predict(features).alias("return_probability"),
        "came_back",
    )
