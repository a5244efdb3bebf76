"""Reports and change previews for the travel agency's bookings and customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    concat,
    count_distinct,
    datediff,
    lit,
    octet_length,
)

from tillroll import milestones
from tillroll.functions.dates import job_timestamp
from tillroll.integrity import generated
from tillroll.integrity.schema import matches
from tillroll.integrity.travel_schema import (
    BOOKINGS_SCHEMA,
    EMAIL_PATTERN,
    PHONE_PATTERN,
    TICKET_STATUSES,
    TRAVELLERS,
)
from tillroll.operators import changes, profiling, travel
from tillroll.sources.tables import read_table, read_tables


def travel_tables_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the four booking tables, reporting data types and missing value counts."""
    return profiling.union_tables(
        read_tables(spark, data_dir, *BOOKINGS_SCHEMA), profiling.describe
    ).drop("comment")


def ticket_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket with its traveller, destination, flight time, hotel, price and status."""
    return travel.build_manifest(
        *read_tables(
            spark, data_dir, "tickets", "travellers", "hotels", "ticket_statuses"
        ).values()
    )


def tickets_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that have no cancelled status record."""
    statuses = read_table(spark, data_dir, "ticket_statuses")
    cancellations = statuses.filter(col("status_name") == TICKET_STATUSES[-1]).toDF(
        "ticket_id", "status_name"
    )
    return changes.delete_by_keys(
        read_table(spark, data_dir, "tickets"), cancellations, "ticket_id"
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by lead time in days from issue to flight. A negative lead time indicates a data error."""
    lead_days = datediff("date_and_time_of_flight", "ticket_issue_date").alias(
        "lead_days"
    )
    return (
        read_table(spark, data_dir, "tickets")
        .groupBy(lead_days)
        .agg(count_distinct("ticket_id").alias("tickets"))
    )


def departures_so_far(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Count tickets by country and by whether the flight has departed as of ``now``."""
    has_departed = (col("date_and_time_of_flight") <= job_timestamp(now)).alias(
        "has_departed"
    )
    tickets = read_table(spark, data_dir, "tickets")
    return tickets.groupBy("id_countries", has_departed).agg(
        count_distinct("ticket_id").alias("tickets")
    )


def cascade_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a cascading delete of each city would remove, and whether ticket statuses block it."""
    return travel.compute_city_delete_impact(
        *read_tables(spark, data_dir, "hotels", "tickets", "ticket_statuses").values()
    )


def traveller_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traveller records into connected components linked by a shared phone or email."""
    return travel.find_duplicate_groups(read_table(spark, data_dir, "travellers"))


def reachable_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travellers whose phone and email both pass format validation."""
    is_malformed = matches(PHONE_PATTERN).broken_by(col("phone")) | matches(
        EMAIL_PATTERN
    ).broken_by(col("email"))
    return (
        read_table(spark, data_dir, "travellers")
        .filter(~is_malformed)
        .select("traveller_id", "phone", "email")
    )


def traveller_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each traveller's name and phone into a contact line, which is null if any part is null."""
    contact_line = concat(
        "lastname", lit(", "), "firstname", lit(": +"), "phone"
    ).alias("contact_line")
    return read_table(spark, data_dir, "travellers").select(
        "traveller_id", contact_line
    )


def traveller_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum character and byte length of each traveller string column, for column sizing."""
    travellers = read_table(spark, data_dir, "travellers")
    string_columns = [name for name, dtype in travellers.dtypes if dtype == "string"]
    return (
        travellers.unpivot([], string_columns, "column_name", "text")
        .groupBy("column_name")
        .agg(
            F.max(char_length("text")).alias("max_characters"),
            F.max(octet_length("text")).alias("max_bytes"),
        )
    )


def _read_edits_and_travellers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "traveller_edits"), read_table(
        spark, data_dir, "travellers"
    )


def sign_up_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sequential traveller ID that each sign-up will be assigned."""
    return travel.assign_traveller_ids(
        *_read_edits_and_travellers(spark, data_dir)
    ).select("traveller_id", *travel.EDIT_ORDER)


def sign_ups_with_defaults(
    spark: SparkSession, data_dir: str, now: datetime = milestones.TRAVEL_AS_OF
) -> DataFrame:
    """Apply default values for the traveller columns that sign-ups omit."""
    sign_ups = travel.get_sign_ups(read_table(spark, data_dir, "traveller_edits"))
    return generated.apply_defaults(sign_ups, TRAVELLERS, now).drop("traveller_id")


def travellers_with_latest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each traveller's phone and email from their latest edit. Nulls also overwrite existing values."""
    edits, travellers = _read_edits_and_travellers(spark, data_dir)
    contact_columns = ("traveller_id", "phone", "email")
    latest_contacts = travel.get_latest_details(edits).select(*contact_columns)
    return changes.update_from(
        travellers.select(*contact_columns), latest_contacts, "traveller_id"
    )


def changed_travellers(
    spark: SparkSession, data_dir: str, now: datetime = milestones.TRAVEL_AS_OF
) -> DataFrame:
    """Return the travellers changed by their latest edit, with the new values and ``updated_at`` set to ``now``."""
    edits, travellers = _read_edits_and_travellers(spark, data_dir)
    return generated.get_changed_rows(
        travellers, travel.get_latest_details(edits), TRAVELLERS, now
    )
