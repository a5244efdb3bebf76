"""Reports on rows that violate the declared validation rules and key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.integrity import checks
from tillroll.integrity.card_schema import CARD_SCHEMA
from tillroll.integrity.schema import ForeignKey
from tillroll.integrity.travel_schema import BOOKINGS_SCHEMA, TRAVELLERS
from tillroll.operators.profiling import union_all
from tillroll.sources.tables import read_table, read_tables


def _find_violations(spark: SparkSession, data_dir: str, *rule_types: str) -> DataFrame:
    tables = read_tables(spark, data_dir, *BOOKINGS_SCHEMA)
    return union_all(
        checks.find_rule_violations(df, BOOKINGS_SCHEMA[name], rule_types)
        for name, df in tables.items()
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the travellers, hotels and tickets that violate a not-null, range or length constraint."""
    tables_with_pk = [name for name, table in BOOKINGS_SCHEMA.items() if table.primary]
    violations = _find_violations(spark, data_dir, "required", "range", "length")
    return (
        violations.filter(col("table_name").isin(tables_with_pk))
        .drop("bad_value")
        .distinct()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in the travel schema's primary and unique keys."""
    return checks.find_duplicate_keys(
        BOOKINGS_SCHEMA, read_tables(spark, data_dir, *BOOKINGS_SCHEMA)
    )


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the travellers whose phone or email does not match the required pattern."""
    violations = _find_violations(spark, data_dir, "pattern")
    return violations.select(
        col("row_id").alias("traveller_id"), "column_name", "bad_value"
    )


def edits_with_malformed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edits that would give a traveller a malformed phone or email."""
    violations = checks.find_rule_violations(
        read_table(spark, data_dir, "traveller_edits"), TRAVELLERS, ["pattern"]
    )
    return violations.select(
        col("row_id").alias("edit_id"), "column_name", "bad_value"
    ).distinct()


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each invalid enum value in the travel tables."""
    violations = _find_violations(spark, data_dir, "enum")
    return violations.groupBy("table_name", "column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def rows_with_invalid_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hotels and tickets with an invalid enum value, so that each can be corrected."""
    return _find_violations(spark, data_dir, "enum").drop("rule").distinct()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys across the travel, card and basket tables."""
    schema = {**BOOKINGS_SCHEMA, **CARD_SCHEMA}
    tables = read_tables(spark, data_dir, *schema, "basket_lines", "order_log")
    orphan_order_keys = checks.find_orphan_keys(
        tables, "basket_lines", ForeignKey("id_o", "order_log")
    )
    return checks.find_foreign_key_violations(schema, tables).unionByName(
        orphan_order_keys
    )


def lines_of_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the basket lines whose product is not in the catalogue."""
    products = read_table(spark, data_dir, "product_values").select("id_prod")
    return checks.orphans(
        read_table(spark, data_dir, "basket_lines"), "id_prod", products
    )
