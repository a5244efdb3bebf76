"""Boundary tests for buyer segmentation, cohorts and repeat purchases."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.rows import day, create_df, collect_as_dict, create_orders_df, collect_sorted
from tillroll.functions.dates import month_ends
from tillroll.operators import buyers, cohorts, lifecycle, new_buyers, repeat, rfm
from tillroll.sources.orders import logged_orders

TODAY = "2017-12-31"


def days_ago(days: int):
    return day(TODAY, -days)


def rfm_digits(spark, position: int, orders: list) -> str:
    codes = collect_as_dict(
        rfm.rfm_scores(create_orders_df(spark, *orders), day(TODAY)),
        "user_id",
        "rfm_code",
    )
    return "".join(code[position] for code in codes.values())


def test_recency_bands(spark):
    assert (
        rfm_digits(spark, 0, [(days, 100, days_ago(days)) for days in (45, 46, 90, 91)])
        == "3221"
    )


def test_frequency_bands(spark):
    assert (
        rfm_digits(
            spark,
            1,
            [(count, 100, TODAY) for count in (1, 2, 4, 5) for _ in range(count)],
        )
        == "1223"
    )


def test_monetary_bands(spark):
    amounts = (9999.99, 10_000, 20_000, 20_000.01)
    assert (
        rfm_digits(
            spark,
            2,
            [(user_id, amount, TODAY) for user_id, amount in enumerate(amounts)],
        )
        == "1223"
    )


def test_orders_after_as_of_date_are_not_scored_but_count_toward_bulk_limit(spark):
    orders_df = create_orders_df(
        spark,
        (1, 100, TODAY),
        (1, 100, days_ago(-1)),
        (2, 100, TODAY),
        *[(2, 100, days_ago(-1))] * 2,
    )
    assert collect_sorted(rfm.rfm_scores(orders_df, day(TODAY), max_orders=2)) == [
        (1, 0, 1, 100, "311", "REGULAR")
    ]


def test_rfm_summary_sorts_by_status_revenue_descending(spark):
    orders_df = create_orders_df(
        spark,
        (1, 100, TODAY),
        (2, 15_000, days_ago(200)),
        (3, 100, days_ago(200)),
        (4, 100, days_ago(200)),
    )
    summary = rfm.rfm_summary(
        rfm.code_totals(rfm.rfm_scores(orders_df, day(TODAY)))
    ).collect()
    assert [(row.rfm_code, row.status_revenue) for row in summary] == [
        ("111", 15200),
        ("112", 15200),
        ("311", 100),
    ]


def test_lifecycle_boundaries(spark):
    histories = [
        ("new", [(100, 90)]),
        ("lost", [(60_000, 91)]),
        ("regular", [(100, 300), (60_000, 120)]),
        ("lost", [(100, 300), (100, 121)]),
        ("supervip", [(60_000, 122), (100, 0)]),
        ("unclassified", [(60_000, 123), (100, 0)]),
        ("unclassified", [(60_000, 124), (100, 0)]),
        ("vip", [(60_000, 125), (100, 0)]),
        ("unclassified", [(50_000, 10), (100, 0)]),
        ("supervip", [(60_000, 5), (100, 5)]),
    ]
    orders = [
        (user_id, price, days_ago(age))
        for user_id, (_, history) in enumerate(histories)
        for price, age in history
    ]
    actual = collect_as_dict(
        lifecycle.segments_as_of(create_orders_df(spark, *orders), day(TODAY)),
        "user_id",
        "segment",
    )
    assert list(actual.values()) == [segment for segment, _ in histories]


def test_snapshots_match_segments_as_of_each_date(spark, odd_data_dir):
    orders_df = logged_orders(spark, odd_data_dir)
    dates = month_ends(day("2016-11-01"), 3)
    snapshots_df = lifecycle.segment_snapshots(orders_df, dates, max_orders=5)
    for as_of in dates:
        as_of_df = snapshots_df.filter(col("as_of") == as_of).drop("as_of")
        assert collect_sorted(as_of_df) == collect_sorted(
            lifecycle.segments_as_of(orders_df, as_of, max_orders=5)
        )


def test_rejects_unsorted_snapshot_dates(spark):
    with pytest.raises(ValueError):
        buyers.buyer_snapshots(create_orders_df(spark), [day(TODAY), days_ago(1)])


def test_trend_rounds_exact_half_up_despite_repeating_decimals(spark):
    # The changes are 33.33..., 275, 6.66... and 12.5 percent, whose mean is exactly 81.875.
    dates = month_ends(day("2017-01-01"), 5)
    segment_sizes = [
        (as_of, "new", users)
        for as_of, users in zip(dates, (3, 4, 15, 16, 18), strict=True)
    ]
    totals_df = create_df(
        spark,
        "as_of date, segment string, users bigint",
        [*segment_sizes, (dates[0], "vip", 1)],
    )
    assert collect_sorted(lifecycle.segment_trend(totals_df, dates)) == [
        ("new", 3, 4, 15, 16, 18, Decimal("81.88"))
    ]


def test_projection_applies_transitions_and_new_buyers_at_each_step(spark):
    transitions = [("new", "new", 3), ("new", "lost", 1), ("none", "new", 5)]
    observed_df = create_df(
        spark, "from_segment string, to_segment string, users bigint", transitions
    )
    projected_df = lifecycle.project_segments(observed_df, steps=2)
    assert projected_df.count() == 2 * len(lifecycle.SEGMENTS)
    expected = [(1, "lost", 3), (1, "new", 11), (2, "lost", 5.75), (2, "new", 13.25)]
    assert collect_sorted(projected_df.filter("expected_users > 0")) == expected


def test_cohort_matrix_uses_zero_for_inactive_months_and_null_for_future_months(spark):
    orders_df = create_orders_df(
        spark,
        (1, 200, "2017-10-31"),
        (1, 50, TODAY),
        (1, 999, "2018-01-01"),
        (2, 100, TODAY),
    )
    matrix_df = cohorts.cohort_matrix(
        cohorts.cohort_cells(orders_df), day(TODAY), ages=4
    )
    assert collect_sorted(matrix_df) == [
        ("201710", 1, 200, 1, 0, 0.25, None),
        ("201712", 1, 100, 1, None, None, None),
    ]


def test_days_to_second_order_is_zero_for_same_day_orders(spark):
    orders_df = create_orders_df(
        spark,
        (1, 99, days_ago(9)),
        (1, 99, days_ago(9)),
        (1, 99, TODAY),
        (2, 99, days_ago(7)),
        (2, 99, TODAY),
    )
    assert collect_sorted(repeat.days_to_second_order(orders_df)) == [(1, 0), (2, 7)]
    assert collect_sorted(repeat.days_to_second_order(orders_df, max_orders=2)) == [
        (2, 7)
    ]


def test_buying_spells_split_only_on_gaps_over_ninety_days(spark):
    spells_df = repeat.buying_spells(
        create_orders_df(
            spark, (1, 10, days_ago(181)), (1, 20, days_ago(91)), (1, 40, TODAY)
        )
    )
    assert collect_sorted(spells_df) == [
        (1, days_ago(181), days_ago(91), 2, 30),
        (1, days_ago(0), days_ago(0), 1, 40),
    ]


def test_first_month_orders_count_as_new_and_empty_months_are_zero_filled(spark):
    orders_df = create_orders_df(
        spark, (1, 100.5, "2017-01-01"), (1, 100, "2017-01-31"), (1, 70, "2017-03-01")
    )
    stats_df = new_buyers.monthly_statistics(
        buyers.buyer_months(orders_df), day("2017-01-01"), 3
    )
    assert [row[1:] for row in collect_sorted(stats_df)] == [
        (2, 201, 2, 201),
        (0, 0, 0, 0),
        (1, 70, 0, 0),
    ]
    pct_changes = collect_as_dict(
        new_buyers.monthly_trend(stats_df), "month_start", "all_orders_pct"
    )
    assert list(pct_changes.values()) == [None, -100, None]
