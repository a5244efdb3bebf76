"""Tests that compare every job and report with its reference SQL on sample, edge-case and empty tables."""

from unittest.mock import Mock

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tillroll.catalog import entry_points
from tillroll.operators import ranking, skew

EXACT_ENTRY_POINTS = {
    name: function
    for name, function in entry_points().items()
    if get_reference_sql(function)
}
APPROXIMATE_ENTRY_POINTS = {
    name: function
    for name, function in entry_points().items()
    if name not in EXACT_ENTRY_POINTS
}


@pytest.mark.parametrize("name", EXACT_ENTRY_POINTS)
def test_matches_sql_on_edge_case_tables(
    spark, odd_data_dir, name, monkeypatch, request
):
    """Compare with the reference SQL, then repeat with the large-table plan if a lookup join or ranking is used."""
    spies = [Mock(wraps=skew.fits_broadcast), Mock(wraps=ranking._sorted_slices)]
    monkeypatch.setattr(skew, "fits_broadcast", spies[0])
    monkeypatch.setattr(ranking, "_sorted_slices", spies[1])
    assert_matches_sql(
        EXACT_ENTRY_POINTS[name](spark, odd_data_dir),
        get_reference_sql(EXACT_ENTRY_POINTS[name]),
        odd_data_dir,
    )
    if any(spy.called for spy in spies):
        request.getfixturevalue("cluster_like")
        assert_matches_sql(
            EXACT_ENTRY_POINTS[name](spark, odd_data_dir),
            get_reference_sql(EXACT_ENTRY_POINTS[name]),
            odd_data_dir,
        )


@pytest.mark.thorough
@pytest.mark.parametrize("name", EXACT_ENTRY_POINTS)
def test_matches_sql_on_sample_tables_without_broadcasts(
    spark, data_dir, cluster_like, name
):
    assert_matches_sql(
        EXACT_ENTRY_POINTS[name](spark, data_dir),
        get_reference_sql(EXACT_ENTRY_POINTS[name]),
        data_dir,
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", EXACT_ENTRY_POINTS)
def test_matches_sql_on_empty_tables(spark, empty_data_dir, name):
    assert_matches_sql(
        EXACT_ENTRY_POINTS[name](spark, empty_data_dir),
        get_reference_sql(EXACT_ENTRY_POINTS[name]),
        empty_data_dir,
    )


@pytest.mark.parametrize("name", APPROXIMATE_ENTRY_POINTS)
def test_approximate_result_has_same_schema_on_edge_case_and_empty_tables(
    spark, odd_data_dir, empty_data_dir, name
):
    edge_case_df, empty_case_df = (
        APPROXIMATE_ENTRY_POINTS[name](spark, input_dir)
        for input_dir in (odd_data_dir, empty_data_dir)
    )
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert len(edge_case_df.collect()) >= max(1, len(empty_case_df.collect()))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_revenue",
        "yoy_growth",
        "cohort_revenue",
        "cohort_matrix",
        "date_coverage",
    ],
)
def test_period_reports_are_sorted_chronologically(spark, odd_data_dir, name):
    periods = [
        row[:2] for row in EXACT_ENTRY_POINTS[name](spark, odd_data_dir).collect()
    ]
    assert periods == sorted(periods)


def test_listings_have_expected_sort_order(spark, odd_data_dir):
    positions = [
        row.position
        for row in EXACT_ENTRY_POINTS["daily_order_counts"](
            spark, odd_data_dir
        ).collect()
    ]
    dates = [
        row.order_date
        for row in EXACT_ENTRY_POINTS["archive_latest_first"](
            spark, odd_data_dir
        ).collect()
    ]
    history = [
        row.position
        for row in EXACT_ENTRY_POINTS["buyer_order_history"](
            spark, odd_data_dir
        ).collect()
    ]
    assert (
        positions == sorted(positions)
        and history == sorted(history)
        and dates == sorted(dates, reverse=True)
    )


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 1 AS n, 2.5::DOUBLE AS x",
        "SELECT 1::BIGINT AS n, 2::DOUBLE AS x",
        "SELECT 1 AS m, 2::DOUBLE AS x",
        "SELECT 1 AS n, 2::DOUBLE AS x FROM range(2)",
    ],
)
def test_comparison_detects_value_schema_and_row_count_mismatches(
    spark, empty_data_dir, sql
):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n, 2D AS x"), sql, empty_data_dir)
