"""Reader for the 22 raw travel tables. Four have their own files and the rest are combined in two shared files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.integrity.travel_schema import BOOKINGS_SCHEMA, TRAVEL_SCHEMA
from tillroll.sources.tables import read_table, read_tables

# Tables stored in ``travel_links``. All other small tables are stored in ``travel_lookups``.
LINK_TABLES = ("traveller_groups", "group_members", "ticket_payments", "ticket_bonuses")


def read_travel_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all travel tables with their declared columns, keyed by name. No constraints are enforced."""
    tables = read_tables(spark, data_dir, *BOOKINGS_SCHEMA)
    links_df, lookups_df = (
        read_table(spark, data_dir, name) for name in ("travel_links", "travel_lookups")
    )
    for name, table in TRAVEL_SCHEMA.items():
        if name not in tables:
            source_df = links_df if name in LINK_TABLES else lookups_df
            tables[name] = source_df.filter(col("table_name") == name).select(
                table.columns
            )
    return tables
