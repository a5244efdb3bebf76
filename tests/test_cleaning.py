"""Tests for data cleaning, row updates and deletes, and outlier detection on handwritten inputs."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc

from tests.rows import (
    day,
    create_df,
    collect_as_dict,
    create_orders_df,
    collect_sorted,
    write_tables,
)
from tillroll.operators import changes, cleaning, outliers, profiling, sales
from tillroll.operators.cleaning import PriceBand
from tillroll.plans.cleanup import (
    archive_without_zero_dates,
    log_without_highest_prices,
)
from tillroll.plans.inspection import (
    highest_priced_archive_rows,
    placeholder_export_rows,
)


def test_price_limits_are_inclusive_and_applied_after_fixes(spark):
    prices = [-2086, -10, 49.99, 50, 150_000, 150_000.01, None]
    orders_df = create_orders_df(spark, *((1, price, "2016-01-01") for price in prices))
    cleaned_df = cleaning.clean_prices(
        orders_df, PriceBand(50, 150_000), fixes={1: 2086, 7: 60}
    )
    assert collect_as_dict(cleaned_df, "order_id", "price") == {
        1: 2086,
        4: 50,
        5: 150_000,
        7: 60,
    }


def test_rejection_reason_is_first_failed_check(spark):
    # These rows are deliberately malformed.
    rows = [
        (None, None, "", ""),
        (1, 0, " ", "x"),
        (2, 0, "0,70", "00.00.0000"),
        (3, 0, "0,x", "x"),
        (4, 0, "x", "x"),
    ]
    accepted_df, rejected_df = cleaning.split_export(
        create_df(spark, "order_export", [*rows, (0, 0, "-5", "1.1.2016")])
    )
    assert collect_sorted(accepted_df) == [(0, 0, -5, day("2016-01-01"))]
    reasons = [
        "missing_id",
        "missing_price",
        "zero_date",
        "price_below_one",
        "bad_price",
    ]
    assert list(collect_as_dict(rejected_df, "id_o", "reason").values()) == reasons


def test_only_buyers_above_order_limit_are_bulk_accounts(spark):
    orders_df = create_orders_df(
        spark, *[(1, 100, "2016-01-01")] * 3, *[(2, 100, "2016-01-01")] * 4
    )
    assert (
        collect_sorted(cleaning.drop_bulk_accounts(orders_df, max_orders=3), "user_id")
        == [(1,)] * 3
    )


def test_removes_exactly_one_duplicate_of_highest_priced_order(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        order_log=[(2, 1, 900, "2016-01-01")] + [(1, 1, 900, "2016-01-01")] * 3,
    )
    assert collect_sorted(log_without_highest_prices(spark, input_dir), "order_id") == [
        (1,),
        (1,),
        (2,),
    ]


def test_delete_top_handles_large_row_counts(spark, cluster_like):
    assert collect_sorted(
        changes.delete_top(spark.range(20_003), [desc("id")], 20_000)
    ) == [(0,), (1,), (2,)]


def test_detects_space_padded_placeholders(spark, tmp_path):
    export = [(1, 1, " 0,5", "01.02.2016"), (2, 1, "10,5", "01.02.2016")]
    input_dir = write_tables(
        tmp_path,
        order_export=export,
        order_archive=[(1, 1, 0.0, " 00.00.0000 "), (2, 1, 0.0, None)],
    )
    assert collect_sorted(placeholder_export_rows(spark, input_dir), "id_o") == [(1,)]
    assert collect_sorted(archive_without_zero_dates(spark, input_dir), "id_o") == [
        (2,)
    ]


def test_price_that_overflows_decimal_ranks_highest(spark, tmp_path):
    prices = [500.0, None, math.nan, 1e17, -3.0]
    input_dir = write_tables(
        tmp_path,
        order_archive=[(n, 1, price, "01.02.2016") for n, price in enumerate(prices)],
    )
    assert [
        row.order_id for row in highest_priced_archive_rows(spark, input_dir).collect()
    ] == [3, 0, 4, 2, 1]


def test_null_condition_neither_deletes_nor_updates(spark):
    df = create_df(spark, "n int", [(1,), (2,), (None,)])
    assert collect_sorted(changes.delete_where(df, col("n") > 1)) == [(None,), (1,)]
    assert collect_sorted(changes.update_where(df, col("n") > 1, {"n": 9})) == [
        (None,),
        (1,),
        (9,),
    ]


def test_null_in_matched_source_row_overwrites_target(spark):
    target_df = create_df(
        spark, "key int, n int", [(1, 10), (2, 20), (3, 30), (None, 40)]
    )
    source_df = create_df(
        spark, "key int, n int", [(1, 11), (2, None), (None, 0), (9, 9)]
    )
    assert collect_as_dict(
        changes.update_from(target_df, source_df, "key"), "key", "n"
    ) == {1: 11, 2: None, 3: 30, None: 40}


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    df = create_df(
        spark,
        "id int, n int",
        [(1, None), (1, None), (2, None), (2, 5), (3, 1), (None, 1), (None, 2)],
    )
    assert collect_sorted(profiling.audit_key(df, "id")) == [(7, 2, 3, 2, 1, False)]


def test_reconciliation_flags_mismatched_totals(spark):
    schema = "users bigint, revenue decimal(28,2)"
    source_df = create_df(spark, schema, [(3, 10)])
    derived_df = create_df(spark, schema, [(1, 4), (2, 5.99)])
    assert collect_sorted(profiling.reconcile(source_df, derived_df)) == [
        (3, 3, True, 10, Decimal("9.99"), False)
    ]


def test_iterative_trimming_removes_masked_outliers(spark):
    prices = [100, 101] * 20 + [200, 10**9]
    trimmed_df, log_df = outliers.trim_prices(
        create_orders_df(spark, *((1, price, "2016-01-01") for price in prices))
    )
    assert collect_sorted(log_df) == [
        (1, 42, 1, 100, 200),
        (2, 41, 1, 100, 101),
        (3, 40, 0, 100, 101),
    ]
    assert trimmed_df.count() == 40


@pytest.mark.parametrize("prices", [[70] * 5, [70] * 9 + [5000]])
def test_trimming_keeps_constant_prices_and_prices_at_threshold(spark, prices):
    _, log_df = outliers.trim_prices(
        create_orders_df(spark, *((1, price, "2016-01-01") for price in prices))
    )
    assert collect_sorted(log_df) == [(1, len(prices), 0, 70, max(prices))]


def test_missing_ranges_include_boundary_gaps_and_estimate_from_preceding_days(spark):
    orders_df = create_orders_df(
        spark, (1, 100, "2016-01-03"), (1, 300, "2016-01-04"), (1, 800, "2016-03-01")
    )
    gaps_df = outliers.missing_ranges(
        sales.daily_sales(orders_df), day("2016-01-01"), day("2016-03-03")
    )
    assert collect_sorted(gaps_df) == [
        (day("2016-01-01"), day("2016-01-02"), 2, None),
        (day("2016-01-05"), day("2016-02-29"), 56, 56 * 200),
        (day("2016-03-02"), day("2016-03-03"), 2, 2 * 800),
    ]
