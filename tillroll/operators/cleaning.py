"""Clean raw orders: cast types, reject invalid rows, apply price limits and remove bulk accounts.

A raw log has the columns ``id_o, user_id, price, o_date``; price and date may still be strings.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc_nulls_last,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    trim,
    try_element_at,
    when,
)

from tillroll.functions.money import PRICE_TYPE
from tillroll.functions.parsing import ZERO_DATE, is_blank, parse_date, parse_price
from tillroll.operators.changes import delete_first, delete_by_keys, update_where

RAW_COLUMNS = ("id_o", "user_id", "price", "o_date")
ORDER_COLUMNS = ("order_id", "user_id", "price", "order_date")
ORDER_SCHEMA = f"order_id bigint, user_id bigint, price {PRICE_TYPE}, order_date date"


@dataclass(frozen=True)
class PriceBand:
    """An inclusive price range, with no upper bound if ``highest`` is None."""

    lowest: int
    highest: int | None = None

    def holds(self, price: Column) -> Column:
        """Check whether a price is within the range."""
        return (
            price >= self.lowest
            if self.highest is None
            else price.between(self.lowest, self.highest)
        )


def typed_orders(raw: DataFrame) -> DataFrame:
    """Convert each raw row to the standard column names and types. Values that cannot be converted become null."""
    dtypes = dict(raw.dtypes)
    price = (
        parse_price("price")
        if dtypes["price"] == "string"
        else col("price").try_cast(PRICE_TYPE)
    )
    order_date = (
        parse_date("o_date")
        if dtypes["o_date"] == "string"
        else col("o_date").cast("date")
    )
    columns = (
        col("id_o").alias("order_id"),
        "user_id",
        price.alias("price"),
        order_date.alias("order_date"),
    )
    if (dtypes["price"], dtypes["o_date"]) == (PRICE_TYPE, "date"):
        return raw.select(*columns)
    # With a plain projection, the optimizer would duplicate the parsing in every downstream filter.
    return raw.select(inline(array(struct(*columns))))


def _is_below_one() -> Column:
    return trim("price").startswith("0,")


def rejection_reason(
    price: Column | None = None, order_date: Column | None = None
) -> Column:
    """Return the first rejection reason for a row of a text export, or null if the row is valid.

    Pass the typed ``price`` and ``order_date`` if the strings have already been parsed.
    """
    return (
        when(col("id_o").isNull(), "missing_id")
        .when(col("user_id").isNull(), "missing_user")
        .when(is_blank("price"), "missing_price")
        .when(is_blank("o_date"), "missing_date")
        .when(trim("o_date") == ZERO_DATE, "zero_date")
        .when(_is_below_one(), "price_below_one")
        .when(isnull(parse_price("price") if price is None else price), "bad_price")
        .when(
            isnull(parse_date("o_date") if order_date is None else order_date),
            "bad_date",
        )
    )


def validate_export(raw: DataFrame, band: PriceBand | None = None) -> DataFrame:
    """Parse a text export into orders with a ``rejected`` column: the raw row and its ``reason``, or null if valid.

    Each string is parsed once. Any extra columns are passed through.
    """
    parsed = struct(
        parse_price("price").alias("amount"), parse_date("o_date").alias("order_date")
    )
    reason = rejection_reason(col("amount"), col("order_date"))
    if band is not None:
        reason = reason.when(~band.holds(col("amount")), "price_out_of_band")
    validated_df = raw.select("*", inline(array(parsed))).withColumn("reason", reason)
    rejected = when(col("reason").isNotNull(), struct(*RAW_COLUMNS, "reason")).alias(
        "rejected"
    )
    typed_cols = (
        col("id_o").alias("order_id"),
        "user_id",
        col("amount").alias("price"),
        "order_date",
    )
    return validated_df.select(*typed_cols, rejected, *raw.drop(*RAW_COLUMNS).columns)


def split_export(
    raw: DataFrame, band: PriceBand | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a text export into valid typed orders and unchanged rejected rows with a ``reason``."""
    validated_df = validate_export(raw, band)
    is_valid = col("rejected").isNull()
    return validated_df.filter(is_valid).select(*ORDER_COLUMNS), validated_df.filter(
        ~is_valid
    ).select("rejected.*")


def has_blank(df: DataFrame) -> Column:
    """Check whether a row contains a null or a blank string. The number 0 is not blank."""
    return reduce(
        or_,
        (
            is_blank(name) if dtype == "string" else isnull(name)
            for name, dtype in df.dtypes
        ),
    )


def is_complete() -> Column:
    """Check whether all four order columns of a typed row are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in ORDER_COLUMNS))


def is_valid_order(band: PriceBand) -> Column:
    """Check whether a typed row is complete and priced within the band."""
    return is_complete() & band.holds(col("price"))


def fix_prices(df: DataFrame, fixes: Mapping[int, int]) -> DataFrame:
    """Apply manual price corrections, keyed by order id."""
    price_map = map_from_arrays(
        lit(list(fixes)).cast("array<bigint>"), lit(list(fixes.values()))
    )
    corrected_price = try_element_at(price_map, col("order_id"))
    return update_where(
        df, col("order_id").isin(list(fixes)), {"price": corrected_price}
    )


def clean_prices(
    df: DataFrame, band: PriceBand, fixes: Mapping[int, int] | None = None
) -> DataFrame:
    """Apply any price fixes, then keep the complete rows within the band."""
    return (fix_prices(df, fixes) if fixes else df).filter(is_valid_order(band))


def price_desc_ordering() -> list[Column]:
    """Return sort expressions for descending price, breaking ties by id, buyer and date."""
    return [
        desc_nulls_last("price"),
        asc("order_id"),
        asc("user_id"),
        asc("order_date"),
    ]


def drop_highest_priced(orders_df: DataFrame, key: Column) -> DataFrame:
    """Remove the single highest-priced row. ``key`` must be unique, even across duplicate rows."""
    return delete_first(orders_df, price_desc_ordering(), key)


def bulk_accounts(orders_df: DataFrame, max_orders: int) -> DataFrame:
    """Return the buyers with more than ``max_orders`` orders, and their order counts."""
    return (
        orders_df.groupBy("user_id")
        .agg(count("*").alias("orders"))
        .filter(col("orders") > max_orders)
    )


def drop_bulk_accounts(orders_df: DataFrame, max_orders: int) -> DataFrame:
    """Remove all orders of buyers who have more than ``max_orders``."""
    return delete_by_keys(orders_df, bulk_accounts(orders_df, max_orders), "user_id")
