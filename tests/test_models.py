"""Tests that evaluate models against simple baselines on a holdout period and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import run_sql
from tests.rows import (
    max_partition_rows,
    collect_as_dict,
    create_orders_df,
    collect_sorted,
)
from tillroll.models import buyer_behaviour, clusters, daily_orders
from tillroll.operators import rfm, sales
from tillroll.plans import predictions
from tillroll.sources.orders import read_archived_orders, logged_orders
from tillroll.sources.orders_sql import ARCHIVED_ORDERS, LOGGED_ORDERS, RETAIL_ORDERS

MID_2017 = date(2017, 6, 30)


@pytest.fixture(params=["data_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def brier_score(labels: pd.Series, probability) -> float:
    return ((labels - probability) ** 2).mean()


def ground_truth_at(
    orders_sql: str, as_of: str, horizon_days: int, input_dir: str
) -> pd.DataFrame:
    sql = f"""
    SELECT user_id, min(age) FILTER (age >= 0) AS recency, sum(price) FILTER (age >= 0) AS past,
        coalesce(sum(price) FILTER (age BETWEEN -{horizon_days} AND -1), 0) AS future
    FROM (SELECT *, DATE '{as_of}' - order_date AS age FROM {orders_sql}) GROUP BY 1 HAVING max(age) >= 0"""
    return run_sql(sql, input_dir).to_pandas().set_index("user_id").sort_index()


def to_pandas_by_user(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("user_id").sort_index()


def test_churn_model_beats_base_rate_and_matches_recency_baseline(spark, folder):
    scored = to_pandas_by_user(predictions.churn_model(spark, folder))
    actuals = ground_truth_at(LOGGED_ORDERS, "2017-06-30", 180, folder)
    base_rate = (
        ground_truth_at(LOGGED_ORDERS, "2016-12-31", 180, folder).future == 0
    ).mean()
    assert scored.churned.equals(actuals.future == 0)
    assert scored.churn_probability.between(0, 1).all()
    assert brier_score(scored.churned, scored.churn_probability) <= 0.95 * brier_score(
        scored.churned, base_rate
    )
    assert (
        auc(scored.churned, scored.churn_probability)
        >= auc(scored.churned, actuals.recency) - 0.03
    )


def test_second_purchase_model_beats_base_rate_and_matches_first_spend_baseline(
    spark, folder
):
    sql = f"""
    SELECT user_id, first_date, year(first_date) AS year, sum(price) FILTER (order_date = first_date)::DOUBLE AS spend,
        bool_or(order_date - first_date BETWEEN 1 AND 90) AS came_back
    FROM (SELECT *, min(order_date) OVER (PARTITION BY user_id) AS first_date FROM {LOGGED_ORDERS})
    WHERE month(first_date) <= 9 GROUP BY 1, 2"""
    buyers = run_sql(sql, folder).to_pandas().set_index("user_id").sort_index()
    actuals = buyers[buyers.year == 2017]
    base_rate = buyers[buyers.year == 2016].came_back.mean()
    scored = to_pandas_by_user(predictions.second_purchase_model(spark, folder))
    assert scored[["first_date", "came_back"]].equals(
        actuals[["first_date", "came_back"]]
    )
    assert brier_score(actuals.came_back, scored.return_probability) <= brier_score(
        actuals.came_back, base_rate
    )
    assert (
        auc(actuals.came_back, scored.return_probability)
        >= auc(actuals.came_back, actuals.spend) - 0.03
    )


def test_spend_model_approximates_total_and_identifies_top_spenders(spark, folder):
    scored = to_pandas_by_user(predictions.future_spend_model(spark, folder))
    actuals = ground_truth_at(RETAIL_ORDERS, "2017-06-30", 90, folder)

    def sum_top_decile_spend(scores: pd.Series):
        return actuals.future[
            (-scores).sort_values(kind="stable").index[: len(scores) // 10]
        ].sum()

    assert scored.actual_spend.equals(actuals.future)
    assert (
        np.isfinite(scored.predicted_spend).all()
        and (scored.predicted_spend >= 0).all()
    )
    assert scored.predicted_spend.sum() == pytest.approx(
        float(actuals.future.sum()), rel=0.3
    )
    assert sum_top_decile_spend(scored.predicted_spend) >= sum_top_decile_spend(
        actuals.past
    )


def test_clusters_are_compact_and_buyers_are_assigned_to_nearest_centroid(
    spark, folder
):
    scored = to_pandas_by_user(predictions.rfm_clusters(spark, folder))
    features = np.c_[
        scored.recency_days, np.log(scored.orders), np.log(scored.spend.astype(float))
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = scored.cluster_no.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_daily_model_error_is_comparable_to_seasonal_naive_baseline(spark, folder):
    counts = run_sql(
        f"SELECT order_date::TIMESTAMP AS day, count(*) AS n FROM {ARCHIVED_ORDERS} GROUP BY 1",
        folder,
    )
    actuals = (
        counts.to_pandas()
        .set_index("day")
        .n.reindex(pd.date_range("2017-01-01", "2018-12-27"), fill_value=0)
    )
    naive_mae = (actuals - actuals.shift(364))["2018":].abs().mean()
    scored = (
        predictions.daily_orders_model(spark, folder).orderBy("order_date").toPandas()
    )
    assert scored.actual_orders.tolist() == actuals["2018":].tolist()
    assert (
        scored.predicted_orders - scored.actual_orders
    ).abs().mean() <= 1.5 * naive_mae


def test_future_orders_do_not_leak_into_buyer_scores(spark, data_dir):
    orders_df = logged_orders(spark, data_dir)
    history_df = orders_df.where(col("order_date") <= MID_2017)
    for column, predict in {
        "churn_probability": lambda df: buyer_behaviour.predict_churn(
            df, date(2016, 12, 31), MID_2017
        ),
        "predicted_spend": lambda df: buyer_behaviour.predict_spend(df, MID_2017),
    }.items():
        assert np.allclose(
            to_pandas_by_user(predict(orders_df))[column],
            to_pandas_by_user(predict(history_df))[column],
            rtol=1e-9,
        )


def test_return_probabilities_use_only_first_day_orders(spark, data_dir):
    orders_df = logged_orders(spark, data_dir)
    joined_df = orders_df.join(
        orders_df.groupBy("user_id").agg(F.min("order_date").alias("first")), "user_id"
    )
    truncated_df = joined_df.where(
        (F.year("first") == 2016) | (col("order_date") == col("first"))
    )
    date_ranges = [(date(year, 1, 1), date(year, 9, 30)) for year in (2016, 2017)]
    full_scores, truncated_scores = (
        to_pandas_by_user(buyer_behaviour.predict_repeat_purchase(df, *date_ranges))
        for df in (orders_df, truncated_df)
    )
    assert np.allclose(
        full_scores.return_probability, truncated_scores.return_probability, rtol=1e-9
    )
    assert full_scores.came_back.any() and not truncated_scores.came_back.any()


def test_future_sales_do_not_leak_into_daily_predictions(spark, data_dir):
    daily_df = sales.daily_sales(read_archived_orders(spark, data_dir))
    dates = (date(2013, 1, 1), date(2017, 12, 31), date(2018, 12, 27))
    full_predictions, truncated_predictions = (
        collect_as_dict(
            daily_orders.predict_daily_orders(df, *dates),
            "order_date",
            "predicted_orders",
        )
        for df in (daily_df, daily_df.where(F.year("order_date") < 2018))
    )
    assert full_predictions == pytest.approx(truncated_predictions, rel=1e-9)


def test_training_on_incomplete_label_window_is_rejected(spark):
    with pytest.raises(ValueError):
        buyer_behaviour.predict_churn(
            create_orders_df(spark), date(2017, 3, 1), MID_2017
        )


def test_single_class_training_data_predicts_base_rate(spark):
    orders_df = create_orders_df(
        spark, (1, 100, "2016-01-01"), (2, 900, "2016-02-01"), (3, 100, "2017-06-01")
    )
    scored_df = buyer_behaviour.predict_churn(orders_df, date(2016, 12, 31), MID_2017)
    assert collect_sorted(scored_df) == [(1, 1.0, True), (2, 1.0, True), (3, 1.0, True)]


@pytest.mark.parametrize(
    "prices, expected", [([100, 100, 100], [0, 0, 0]), ([100, 9000, 100], [1, 0, 1])]
)
def test_buyers_with_identical_features_share_a_cluster(spark, prices, expected):
    orders_df = create_orders_df(
        spark, *((user, price, "2017-01-01") for user, price in enumerate(prices))
    )
    clustered_df = clusters.cluster_buyers(rfm.rfm_scores(orders_df, MID_2017))
    assert (
        list(collect_as_dict(clustered_df, "user_id", "cluster_no").values())
        == expected
    )


@pytest.fixture
def profile_tasks(monkeypatch):
    """Record the row count of the largest partition in each materialized buyer profile table."""
    max_partition_sizes = []
    original_materialize = buyer_behaviour.materialize

    def materialize_spy(df):
        max_partition_sizes.append(max_partition_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(buyer_behaviour, "materialize", materialize_spy)
    return max_partition_sizes


def create_orders_with_bulk_account(spark):
    """Create orders for 6,000 buyers (even IDs reorder in July 2017), plus 6,000 orders for bulk account 0."""
    first_orders = [(user, 100, "2016-01-15") for user in range(1, 6001)]
    repeat_orders = [(user, user, "2017-07-15") for user in range(2, 6001, 2)]
    return create_orders_df(
        spark, *first_orders, *repeat_orders, *[(0, 100, "2016-01-15")] * 6000
    )


def test_spend_profiles_have_bounded_partition_size(spark, task_rows, profile_tasks):
    scored_df = buyer_behaviour.predict_spend(
        create_orders_with_bulk_account(spark), MID_2017, max_orders=2000
    )
    assert collect_as_dict(scored_df, "user_id", "actual_spend") == {
        user: 0 if user % 2 else user for user in range(1, 6001)
    }
    assert 0 < max(profile_tasks) <= task_rows


def test_churn_profiles_have_bounded_partition_size(spark, task_rows, profile_tasks):
    scored_df = buyer_behaviour.predict_churn(
        create_orders_with_bulk_account(spark), date(2016, 12, 31), MID_2017
    )
    assert collect_as_dict(scored_df, "user_id", "churned") == {
        user: user % 2 == 1 or user == 0 for user in range(6001)
    }
    assert 0 < max(profile_tasks) <= task_rows


def test_first_day_profiles_have_bounded_partition_size(
    spark, task_rows, profile_tasks
):
    train_range, score_range = (
        (date(year, 1, 1), date(year, 1, 31)) for year in (2014, 2016)
    )
    scored_df = buyer_behaviour.predict_repeat_purchase(
        create_orders_with_bulk_account(spark),
        train_range,
        score_range,
        within_days=600,
    )
    assert collect_as_dict(scored_df, "user_id", "came_back") == {
        user: user % 2 == 0 and user > 0 for user in range(6001)
    }
    assert 0 < max(profile_tasks) <= task_rows
