"""Reports on baskets, product properties and shipping weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, count_distinct

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import PRICE_TYPE
from tillroll.functions.parsing import parse_measure
from tillroll.operators import baskets
from tillroll.operators.skew import lookup_join
from tillroll.sources.literals import create_literal_df
from tillroll.sources.orders import logged_orders, read_raw_order_log
from tillroll.sources.tables import read_table


def _load_lines_and_weights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    weights = baskets.product_weights(read_table(spark, data_dir, "product_values"))
    return read_table(spark, data_dir, "basket_lines"), weights


def _load_known_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.known_weights(*_load_lines_and_weights(spark, data_dir))


def _build_property_lookup(spark: SparkSession) -> DataFrame:
    return broadcast(
        create_literal_df(
            spark, baskets.PROPERTIES.items(), "property string, id_prop int"
        )
    )


def property_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue rows and distinct products per property code, with the property name where known."""
    usage = (
        read_table(spark, data_dir, "product_values")
        .groupBy("id_prop")
        .agg(count("*").alias("row_count"), count_distinct("id_prod").alias("products"))
    )
    return usage.join(_build_property_lookup(spark), "id_prop", "left")


def catalogue_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue value with its parsed number, or null if it cannot be parsed."""
    return read_table(spark, data_dir, "product_values").withColumn(
        "number", parse_measure("prop_value")
    )


def product_attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the entity-attribute-value catalogue into one typed row per product."""
    return baskets.product_attributes(read_table(spark, data_dir, "product_values"))


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month and property, the sold basket lines whose product has that property in the catalogue."""
    lines = read_table(spark, data_dir, "basket_lines").select("id_o", "id_prod")
    order_months = (
        logged_orders(spark, data_dir)
        .groupBy(col("order_id").alias("id_o"))
        .agg(truncate_to_month(F.min("order_date")))
    )
    property_values = read_table(spark, data_dir, "product_values").join(
        _build_property_lookup(spark), "id_prop"
    )
    product_properties = property_values.select("id_prod", "property").distinct()
    sold_lines = lookup_join(
        lookup_join(lines, order_months, "id_o"),
        product_properties,
        "id_prod",
        sample_from=lines,
    )
    return sold_lines.groupBy("month_start", "property").agg(count("*").alias("lines"))


def basket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total units and basket value (the sum of quantity times unit price)."""
    basket_value = F.sum(col("q") * col("price_for_one").try_cast(PRICE_TYPE))
    lines = read_table(spark, data_dir, "basket_lines").filter(col("id_o").isNotNull())
    return lines.groupBy("id_o").agg(
        F.sum("q").alias("units"), basket_value.alias("basket_value")
    )


def order_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's shipping weight and report missing weights."""
    return baskets.order_weights(*_load_lines_and_weights(spark, data_dir))


def billable_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's billable shipping weight, rounded up to whole kilograms."""
    return _load_known_weights(spark, data_dir).withColumn(
        "billable_kg", ceil("weight_kg").try_cast("bigint")
    )


def heavy_order_users(
    spark: SparkSession, data_dir: str, min_kg: int = baskets.HEAVY_KG
) -> DataFrame:
    """Find the buyers with at least one heavy order (10 kg or more by default)."""
    return baskets.heavy_order_users(
        read_raw_order_log(spark, data_dir),
        _load_known_weights(spark, data_dir),
        min_kg,
    )


def heavy_orders_per_buyer(
    spark: SparkSession, data_dir: str, min_kg: int = baskets.HEAVY_KG
) -> DataFrame:
    """Return the heavy order count and maximum order weight for each buyer with heavy orders."""
    order_buyers = baskets.order_owners(read_raw_order_log(spark, data_dir))
    heavy_orders = baskets.heavy_orders(
        order_buyers, _load_known_weights(spark, data_dir), min_kg
    )
    return heavy_orders.groupBy("user_id").agg(
        count_distinct("order_id").alias("heavy_orders"),
        F.max("weight_kg").alias("max_weight_kg"),
    )


def heavy_orders_by_buyer_type(
    spark: SparkSession, data_dir: str, min_kg: int = baskets.HEAVY_KG
) -> DataFrame:
    """Compare, by month, how often new and returning buyers place heavy orders (10 kg or more by default)."""
    known_weights = _load_known_weights(spark, data_dir)
    return baskets.heavy_orders_by_buyer_type(
        logged_orders(spark, data_dir), known_weights, min_kg
    )
