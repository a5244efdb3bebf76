"""Reports on a travel agency's travellers, hotels and tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    element_at,
    lit,
    lower,
    nullif,
)

from tillroll.functions.money import count_sum, money_sum, null_to_zero
from tillroll.integrity.generated import assign_ids
from tillroll.integrity.travel_schema import PERSONAL_COLUMNS, TICKET_STATUSES
from tillroll.operators.components import connected_components
from tillroll.operators.merging import greatest_per_key
from tillroll.operators.profiling import union_all
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize

# Edits are applied in timestamp order; edit_id breaks ties within the same second.
EDIT_ORDER = ("edited_at", "edit_id")


def get_sign_ups(edits: DataFrame) -> DataFrame:
    """Return the deduplicated edits that have no ``traveller_id`` yet."""
    return edits.filter(col("traveller_id").isNull()).drop("traveller_id").distinct()


def get_updates(edits: DataFrame) -> DataFrame:
    """Return the edits that have a ``traveller_id``."""
    return edits.filter(col("traveller_id").isNotNull())


def assign_traveller_ids(edits: DataFrame, travellers: DataFrame) -> DataFrame:
    """Assign each sign-up a ``traveller_id`` in chronological order, starting after the highest existing id."""
    return assign_ids(
        get_sign_ups(edits),
        EDIT_ORDER,
        "traveller_id",
        travellers.select("traveller_id"),
    )


def get_latest_details(edits: DataFrame) -> DataFrame:
    """Return the personal details from each traveller's latest edit."""
    latest = greatest_per_key("traveller_id", by=EDIT_ORDER)(get_updates(edits))
    return latest.select("traveller_id", *PERSONAL_COLUMNS)


def resolve_ticket_statuses(statuses: DataFrame) -> DataFrame:
    """Return the most advanced valid status for each ``ticket_id``. Cancellation is a terminal state."""
    stages = lit(list(TICKET_STATUSES))
    max_stage_index = F.max(array_position(stages, col("status_name"))).cast("int")
    return (
        statuses.filter(col("status_name").isin(*TICKET_STATUSES))
        .groupBy(col("id_ticket").alias("ticket_id"))
        .agg(element_at(stages, max_stage_index).alias("status_name"))
    )


def build_manifest(
    tickets: DataFrame, travellers: DataFrame, hotels: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return one row per ticket with its traveller, flight time, destination, hotel, price and status."""
    traveller_lookup = travellers.select(
        col("traveller_id").alias("client_id"), "firstname", "lastname"
    )
    hotel_lookup = hotels.select(
        col("hotel_id").alias("hotel"), "hotel_name", "hotel_category"
    )
    manifest = tickets.select(
        "ticket_id",
        "client_id",
        "date_and_time_of_flight",
        "id_countries",
        "hotel",
        "price",
    )
    manifest = manifest.dropDuplicates(["ticket_id"]).join(
        resolve_ticket_statuses(statuses), "ticket_id", "left"
    )
    for join_key, lookup in (("hotel", hotel_lookup), ("client_id", traveller_lookup)):
        manifest = lookup_join(manifest, lookup, join_key, "left", sample_from=tickets)
    return manifest.select(
        "ticket_id",
        "client_id",
        "firstname",
        "lastname",
        "date_and_time_of_flight",
        "id_countries",
        "hotel_name",
        "hotel_category",
        "price",
        "status_name",
    )


def compute_city_delete_impact(
    hotels: DataFrame, tickets: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count, per city, the hotels and tickets a cascading delete would remove and the status rows that block it."""
    status_counts = statuses.groupBy(col("id_ticket").alias("ticket_id")).agg(
        count("*").alias("blockers")
    )
    hotel_totals = (
        tickets.select("ticket_id", "hotel", "price")
        .dropDuplicates(["ticket_id"])
        .join(status_counts, "ticket_id", "left")
        .groupBy(col("hotel").alias("hotel_id"))
        .agg(
            count("*").alias("tickets"),
            F.sum("price").alias("value"),
            F.sum("blockers").alias("blockers"),
        )
    )
    hotels_with_city = hotels.filter(col("city").isNotNull()).join(
        hotel_totals, "hotel_id", "left"
    )
    return hotels_with_city.groupBy("city").agg(
        count("*").alias("hotel_count"),
        count_sum("tickets").alias("ticket_count"),
        money_sum("value").alias("ticket_value"),
        count_sum("blockers").alias("blocking_rows"),
        (count_sum("blockers") == 0).alias("can_delete"),
    )


def _build_contact_edges(travellers: DataFrame) -> DataFrame:
    """Build an edge from each traveller to the lowest ``traveller_id`` with the same phone or email.

    Using a star graph per contact avoids generating every pair.
    """
    edges = []
    for contact in (col("phone"), nullif(lower("email"), lit(""))):
        contacts = travellers.select("traveller_id", contact.alias("contact")).dropna()
        contact_stats = contacts.groupBy("contact").agg(
            F.min("traveller_id").alias("first"), count("*").alias("n")
        )
        shared_contacts = contact_stats.filter(col("n") > 1)
        edges.append(
            lookup_join(contacts, shared_contacts, "contact").select(
                "traveller_id", "first"
            )
        )
    return union_all(edges)


def find_duplicate_groups(travellers: DataFrame) -> DataFrame:
    """Group records connected by a shared phone or email; return each traveller's group id (lowest id) and size."""
    components = materialize(
        connected_components(_build_contact_edges(travellers)).toDF(
            "traveller_id", "leader"
        )
    )
    groups = components.groupBy("leader").agg(
        F.min("traveller_id").alias("group_id"), (count("*") - 1).alias("others")
    )
    grouped = travellers.select("traveller_id").join(
        lookup_join(components, groups, "leader"), "traveller_id", "left"
    )
    return grouped.select(
        "traveller_id",
        coalesce("group_id", "traveller_id").alias("group_id"),
        (null_to_zero("others") + 1).alias("group_size"),
    )
