"""Boundary tests for card limits and order weights."""

from datetime import datetime
from decimal import Decimal

from tests.rows import create_df, collect_as_dict, create_orders_df, collect_sorted
from tillroll.operators import baskets, cards


def create_transactions_df(spark, *transactions: tuple):
    """Create a DataFrame of same-day transactions from (account_id, hhmm, amount) tuples."""
    rows = [
        (txn_id, account_id, 20171011, time, amount)
        for txn_id, (account_id, time, amount) in enumerate(transactions)
    ]
    return create_df(spark, "card_transactions", rows)


def test_summary_rounds_half_away_from_zero_and_keeps_inactive_accounts(spark):
    accounts_df = create_df(spark, "card_accounts", [(1, 500), (2, 500), (3, 500)])
    transactions = [
        (1, 1222, 2068),
        (1, 5, 2069),
        (1, 0, None),
        (2, 2400, -1),
        (2, None, -2),
        (9, 5, 1),
    ]
    assert collect_sorted(
        cards.account_summary(accounts_df, create_transactions_df(spark, *transactions))
    ) == [
        (1, 3, 4137, 2069, datetime(2017, 10, 11)),
        (2, 2, -3, -2, None),
        (3, 0, None, None, None),
    ]


def test_utilization_is_rounded_before_threshold_check(spark):
    accounts_df = create_df(
        spark, "card_accounts", [(1, 1000), (2, 1000), (3, 0), (4, None), (5, -1000)]
    )
    transactions_df = create_transactions_df(
        spark, (1, 5, 704), (2, 5, 705), (3, 5, 1), (4, 5, 1), (5, 5, -705)
    )
    assert collect_as_dict(
        cards.near_limit(accounts_df, transactions_df), "id_client", "used_pct"
    ) == {2: 71, 5: 71}


def test_first_threshold_crossing_uses_event_time_and_ignores_later_refund(spark):
    accounts_df = create_df(spark, "card_accounts", [(1, 1000)])
    transactions = [
        (1, 1200, 1),
        (1, 900, 704),
        (1, 1300, -705),
        (1, 1400, 2000),
        (1, 9999, 5000),
    ]
    crossings_df = cards.first_threshold_crossings(
        accounts_df, create_transactions_df(spark, *transactions)
    )
    assert collect_sorted(crossings_df) == [(1, 0, datetime(2017, 10, 11, 12), 705)]


def test_heavy_threshold_is_inclusive_and_duplicates_do_not_fan_out(spark):
    # Product 1 has a duplicate row and a second, lower weight; product 3's weight is deliberately malformed.
    values = [
        (1, 1, 1, "2.5"),
        (1, 1, 1, "2.5"),
        (1, 1, 1, "1"),
        (2, 2, 1, " 9.999999"),
        (3, 3, 1, "50 kg"),
    ]
    lines = [(1, 1, 1, 4, 1.0), (2, 2, 2, 1, 1.0), (2, 2, 3, 1, 1.0), (3, 3, 3, 1, 1.0)]
    weights_df = baskets.product_weights(create_df(spark, "product_values", values))
    lines = create_df(spark, "basket_lines", lines)
    expected = [(1, 1, 0, 10), (2, 2, 1, Decimal("9.999999")), (3, 1, 1, None)]
    assert collect_sorted(baskets.order_weights(lines, weights_df)) == expected

    orders_df = create_orders_df(spark, (10, None, None), (20, 5, None), (30, 5, None))
    users_df = baskets.heavy_order_users(
        orders_df.union(orders_df), baskets.known_weights(lines, weights_df)
    )
    assert collect_sorted(users_df) == [(10,)]
