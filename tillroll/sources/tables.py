"""Schemas and readers for the input tables, each stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, struct, xxhash64

_PERSONAL_DETAILS_SCHEMA = (
    "firstname string, lastname string, phone bigint, email string, address string, remark string, "
    "user_acquisition_channel int"
)

SCHEMAS = {
    "order_log": "id_o bigint, user_id bigint, price decimal(18,2), o_date date",
    "order_export": "id_o bigint, user_id bigint, price string, o_date string",
    "order_archive": "id_o bigint, user_id bigint, price double, o_date string",
    "card_accounts": "id_client bigint, limit_sum bigint",
    "card_transactions": (
        "id_transaction bigint, id_client bigint, transaction_date bigint, transaction_time bigint, "
        "transaction_sum bigint"
    ),
    "basket_lines": "id_b bigint, id_o bigint, id_prod bigint, q int, price_for_one double",
    "product_values": "id_pv bigint, id_prod bigint, id_prop int, prop_value string",
    "travellers": (
        f"traveller_id bigint, {_PERSONAL_DETAILS_SCHEMA}, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "traveller_edits": f"edit_id bigint, edited_at timestamp_ntz, traveller_id bigint, {_PERSONAL_DETAILS_SCHEMA}",
    "hotels": (
        "hotel_id bigint, hotel_name string, city int, address string, hotel_category string, "
        "food_type bigint, room_types bigint, hotel_description string"
    ),
    "tickets": (
        "ticket_id bigint, name_travel int, ticket_issue_date timestamp_ntz, "
        "date_and_time_of_flight timestamp_ntz, client_id bigint, id_countries bigint, "
        "id_airport_name bigint, is_there_a_transplant bigint, need_for_a_visa string, restrictions string, "
        "purpose_of_travel string, hotel bigint, price decimal(14,2), bonus_program bigint, "
        "payment_methods bigint"
    ),
    "ticket_statuses": "id_ticket bigint, status_name string",
    "travel_lookups": (
        "id bigint, name string, title string, description string, special_notes string, photo_link string, "
        "id_countries bigint, id_airport_name bigint, transfer_in_the_country bigint, transfer_in_the_airport bigint, "
        "number_of_rooms bigint, a_photo bigint, id_photo_bank bigint, id_tour bigint, table_name string"
    ),
    "travel_links": (
        "id_group bigint, name string, id_client bigint, id_ticket bigint, id_payment_methods bigint, "
        "id_bonus_program bigint, table_name string"
    ),
    "travel_id_changes": "change_id bigint, table_name string, old_id bigint, new_id bigint",
    "travel_deletes": "change_id bigint, table_name string, row_id bigint",
}

ORDER_TABLES = ("order_log", "order_export", "order_archive")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference so no file is opened until a query runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read a table's directory as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(get_table_path(data_dir, name))


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash a table's file metadata to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(get_table_path(data_dir, name))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(
        files_df.coalesce(spark.sparkContext.defaultParallelism).agg(digest).first()[0]
    )


def get_source_row_id() -> Column:
    """Return the Parquet row index and file path as a key that distinguishes duplicates and is stable on retry."""
    return struct("_metadata.row_index", "_metadata.file_path")
