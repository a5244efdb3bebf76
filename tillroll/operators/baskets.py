"""Compute order weights from basket lines and a catalogue that stores every product property as a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, nullif, trim, when

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import count_sum, money_sum
from tillroll.functions.parsing import parse_measure
from tillroll.operators.buyers import aggregate_by_buyer
from tillroll.operators.skew import lookup_join

# The catalogue's property codes.
PROPERTIES = {"weight_kg": 1, "colour": 2, "length_m": 3}

HEAVY_KG = 10
WEIGHT = "decimal(38,6)"


def _valid_property_value(name: str) -> Column:
    raw_value = col("prop_value")
    value = (
        nullif(trim(raw_value), lit(""))
        if name == "colour"
        else parse_measure(raw_value)
    )
    return when(col("id_prop") == PROPERTIES[name], value).alias(name)


def product_attributes(properties_df: DataFrame) -> DataFrame:
    """Pivot to one typed row per product: max weight and length, first colour in sort order and unusable row count."""
    typed_df = properties_df.filter(col("id_prod").isNotNull()).select(
        "id_prod", *map(_valid_property_value, PROPERTIES)
    )
    return typed_df.groupBy("id_prod").agg(
        F.max("weight_kg").alias("weight_kg"),
        F.min("colour").alias("colour"),
        F.max("length_m").alias("length_m"),
        count_if(isnull("weight_kg") & isnull("colour") & isnull("length_m")).alias(
            "unusable_rows"
        ),
    )


def product_weights(properties_df: DataFrame) -> DataFrame:
    """Return ``unit_kg`` for each product that has a valid weight."""
    weights_df = product_attributes(
        properties_df.filter(col("id_prop") == PROPERTIES["weight_kg"])
    )
    return weights_df.select("id_prod", col("weight_kg").alias("unit_kg")).dropna()


def order_weights(lines_df: DataFrame, product_weights_df: DataFrame) -> DataFrame:
    """Return the line count, count of lines with unknown weight and exact weight of the rest per ``id_o``."""
    order_lines_df = lines_df.filter(col("id_o").isNotNull()).select(
        "id_o", "id_prod", "q"
    )
    line_kg = col("q") * col("unit_kg")
    return (
        lookup_join(order_lines_df, product_weights_df, "id_prod", "left")
        .groupBy("id_o")
        .agg(
            count("*").alias("lines"),
            count_if(line_kg.isNull()).alias("unweighed_lines"),
            F.sum(line_kg).cast(WEIGHT).alias("weight_kg"),
        )
    )


def known_weights(lines_df: DataFrame, product_weights_df: DataFrame) -> DataFrame:
    """Return ``weight_kg`` per ``order_id`` for orders with at least one line of known weight."""
    return (
        order_weights(lines_df, product_weights_df)
        .select(col("id_o").alias("order_id"), "weight_kg")
        .dropna()
    )


def order_owners(orders_df: DataFrame) -> DataFrame:
    """Return ``order_id`` and ``user_id`` for each log row that has both, regardless of price and date."""
    return orders_df.select("order_id", "user_id").dropna()


def heavy_orders(
    owners_df: DataFrame, order_weights_df: DataFrame, min_kg: int = HEAVY_KG
) -> DataFrame:
    """Filter ``owners_df`` to orders weighing at least ``min_kg`` and add their weight."""
    return lookup_join(
        owners_df, order_weights_df.filter(col("weight_kg") >= min_kg), "order_id"
    )


def heavy_order_users(
    orders_df: DataFrame, order_weights_df: DataFrame, min_kg: int = HEAVY_KG
) -> DataFrame:
    """Return the distinct buyers with at least one order weighing ``min_kg`` or more."""
    return (
        heavy_orders(order_owners(orders_df), order_weights_df, min_kg)
        .select("user_id")
        .distinct()
    )


def heavy_orders_by_buyer_type(
    orders_df: DataFrame, order_weights_df: DataFrame, min_kg: int = HEAVY_KG
) -> DataFrame:
    """Return monthly order count, heavy order count and heavy order revenue for new and returning buyers.

    Orders without a weight are not counted, but are still used to determine a buyer's first order date.
    """
    is_heavy = col("weight_kg") >= min_kg
    buyer_months_df = (
        lookup_join(orders_df, order_weights_df, "order_id")
        .groupBy("user_id", truncate_to_month("order_date"))
        .agg(
            count("*").alias("orders"),
            count_if(is_heavy).alias("heavy_orders"),
            money_sum("price", is_heavy).alias("heavy_revenue"),
        )
    )
    first_dates_df = aggregate_by_buyer(
        orders_df, F.min("order_date").alias("first_date")
    )
    return (
        buyer_months_df.join(first_dates_df, "user_id")
        .groupBy(
            "month_start", (col("first_date") >= col("month_start")).alias("is_new")
        )
        .agg(
            count_sum("orders").alias("orders"),
            count_sum("heavy_orders").alias("heavy_orders"),
            money_sum("heavy_revenue").alias("heavy_revenue"),
        )
    )
