"""Tests for constraints, defaults and cascades. All names, phone numbers and emails are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, dayofmonth

from tests.rows import (
    create_df,
    max_partition_rows,
    collect_as_dict,
    collect_sorted,
    write_tables,
)
from tillroll.integrity import cascades, checks, generated
from tillroll.integrity.admission import BROKEN_RULE_COLUMN
from tillroll.integrity.database import Database
from tillroll.integrity.schema import (
    Field,
    ForeignKey,
    Table,
    dependency_levels,
    build_schema,
)
from tillroll.integrity.travel_schema import PERSONAL_COLUMNS, TRAVEL_SCHEMA, TRAVELLERS
from tillroll.jobs.travel import enforce_travel_schema
from tillroll.plans.travel import departures_so_far

NOW = datetime(2018, 4, 1)
PHONE = 70000000000
CONTACTS = "traveller_id bigint, firstname string, phone bigint, email string"


def child_table(name: str, parent: str, cascade: bool) -> Table:
    fields = (Field("id", "int", "Id"), Field("parent", "int", "Parent"))
    return Table(
        name, name, fields, foreign_keys=(ForeignKey("parent", parent, cascade),)
    )


CASCADE_CHAIN_SCHEMA = build_schema(
    child_table("notes", "tickets", cascade=False),
    child_table("tickets", "hotels", cascade=True),
    child_table("hotels", "cities", cascade=True),
    Table("cities", "cities", (Field("id", "int", "Id"),)),
)


@pytest.fixture
def chain(spark):
    """Return tables for three cities with one hotel each. A note blocks deletion of one of city 2's tickets."""
    child_rows = {
        "hotels": [(10, 1), (20, 2), (30, 3), (40, None)],
        "tickets": [(100, 10), (100, 10), (200, 20), (201, 20), (300, 30), (900, 90)],
        "notes": [(1, 200), (2, None)],
    }
    cities_df = create_df(spark, "id int", [(1,), (2,), (3,)])
    return {"cities": cities_df} | {
        name: create_df(spark, "id int, parent int", rows)
        for name, rows in child_rows.items()
    }


@pytest.fixture
def people(spark, warehouse):
    """Return a database seeded with two travellers."""
    database = Database(warehouse, build_schema(TRAVELLERS), NOW)
    database.create()
    database.insert(
        "travellers",
        create_df(
            spark, CONTACTS, [(1, "A", PHONE + 1, "a@x.org"), (5, "B", PHONE + 2, None)]
        ),
    )
    return database


def test_travel_schema_is_complete_and_ordered_parents_first():
    foreign_keys = [
        key for table in TRAVEL_SCHEMA.values() for key in table.foreign_keys
    ]
    assert (
        len(TRAVEL_SCHEMA),
        len(foreign_keys),
        sum(key.cascade for key in foreign_keys),
    ) == (22, 23, 10)
    level_by_table = {
        table.name: n
        for n, tables in enumerate(dependency_levels(TRAVEL_SCHEMA))
        for table in tables
    }
    assert all(
        level_by_table[key.parent] < level_by_table[name]
        for name, t in TRAVEL_SCHEMA.items()
        for key in t.foreign_keys
    )


def test_rejected_row_does_not_reserve_its_other_unique_keys(spark, people):
    input_rows = [
        (10, None, PHONE + 3, "c@x.org"),
        (11, "C", PHONE + 3, "ИВАН@x.org"),
        (12, "D", PHONE + 3, "d@x.org"),
        (13, "E", PHONE + 4, "d@x.org"),
        (14, "F", PHONE + 5, "иван@X.org"),
        (15, "G", PHONE + 6, "A@X.ORG"),
        (16, "H", 123, None),
        (17, "I", PHONE + 7, None),
        (5, "J", PHONE + 8, None),
    ]
    people.insert("travellers", create_df(spark, CONTACTS, input_rows))
    assert collect_as_dict(
        people.rejected("travellers"), "traveller_id", BROKEN_RULE_COLUMN
    ) == {
        5: "traveller_id:unique",
        10: "firstname:required",
        12: "phone:unique",
        14: "email:unique",
        15: "email:unique",
        16: "phone:pattern",
    }
    assert collect_sorted(people["travellers"], "traveller_id") == [
        (1,),
        (5,),
        (11,),
        (13,),
        (17,),
    ]
    assert people.audit().isEmpty()


def test_insert_fills_omitted_ids_and_defaults_but_preserves_explicit_nulls(
    spark, people
):
    sign_ups = [("Z", PHONE + 8, None), ("Y", PHONE + 9, None)]
    schema = "firstname string, phone bigint, created_at timestamp_ntz"
    people.insert("travellers", create_df(spark, schema, sign_ups), order=["firstname"])
    stored_rows = collect_sorted(
        people["travellers"], "traveller_id", "firstname", "created_at"
    )
    assert stored_rows == [(1, "A", NOW), (5, "B", NOW), (6, "Y", None), (7, "Z", None)]


def test_update_timestamps_only_changed_rows_and_rejects_key_conflicts(spark, people):
    people.update(
        "travellers",
        create_df(
            spark, CONTACTS, [(1, "a", PHONE + 1, "a@x.org"), (5, "B", PHONE + 2, None)]
        ),
    )
    people.update(
        "travellers",
        create_df(spark, CONTACTS, [(5, "B", PHONE + 1, None), (99, "X", PHONE, None)]),
    )
    stored_rows = collect_sorted(
        people["travellers"], "traveller_id", "firstname", "phone", "updated_at"
    )
    assert stored_rows == [(1, "a", PHONE + 1, NOW), (5, "B", PHONE + 2, None)]
    violations = collect_as_dict(
        people.rejected("travellers"), "traveller_id", BROKEN_RULE_COLUMN
    )
    assert violations == {5: "phone:unique", 99: "traveller_id:unknown"}
    assert people["travellers"].schema["phone"].metadata["comment"] == "Phone number"


def test_update_validates_each_edit_and_keeps_last_valid_one(spark, people):
    edits = [(1, "C", PHONE + 3), (1, "C", PHONE + 3), (5, "B", PHONE + 3)]
    edits += [(1, None, PHONE + 3), (1, "D", 7), (9, "E", 1)]
    schema = "traveller_id bigint, firstname string, phone bigint, turn int"
    outcomes_df = people.update(
        "travellers",
        create_df(spark, schema, [(*edit, n) for n, edit in enumerate(edits)] * 2),
        ["turn"],
    )
    assert [
        outcome for _, outcome in collect_sorted(outcomes_df, "turn", "outcome")
    ] == [
        *("applied", "unchanged", "phone:unique"),
        *("firstname:required", "phone:pattern", "traveller_id:unknown"),
    ]
    stored_rows = collect_sorted(
        people["travellers"], "firstname", "phone", "email", "updated_at"
    )
    assert stored_rows == [
        ("B", PHONE + 2, None, None),
        ("C", PHONE + 3, "a@x.org", NOW),
    ]


def test_updated_at_comes_from_last_edit_that_changed_a_value(spark):
    name_edits_by_id = {1: "AAA", 2: "BBB", 3: "ABAA", 4: "BCBB", 5: "", 6: "AAB"}
    existing_df = create_df(
        spark,
        "travellers",
        [{"traveller_id": n, "firstname": "A"} for n in name_edits_by_id],
    )
    edits = [
        {
            "edit_id": 10 * n - seq,
            "edited_at": datetime(2018, 1, seq),
            "traveller_id": n,
            "firstname": name,
        }
        for n, names in name_edits_by_id.items()
        for seq, name in enumerate(names, start=1)
    ]
    merged_df = generated.apply_edits(
        existing_df,
        create_df(spark, "traveller_edits", edits * 2),
        TRAVELLERS,
        PERSONAL_COLUMNS,
        "edited_at",
        "edit_id",
    )
    actual = collect_sorted(
        merged_df.withColumn("turn", dayofmonth("updated_at")),
        "traveller_id",
        "firstname",
        "turn",
    )
    assert actual == [
        (1, "A", None),
        (2, "B", 1),
        (3, "A", 3),
        (4, "B", 3),
        (5, "A", None),
        (6, "B", 3),
    ]


def test_delete_cascades_across_levels_unless_restricted_by_foreign_key(chain):
    delete_plan = cascades.plan_delete(
        CASCADE_CHAIN_SCHEMA, chain, "cities", col("id") < 3
    )
    assert {
        name: collect_as_dict(df, "row_id", "outcome")
        for name, df in delete_plan.outcomes.items()
    } == {
        "cities": {1: "deleted", 2: "blocked"},
        "hotels": {10: "deleted", 20: "kept"},
        "tickets": {100: "deleted", 200: "blocking", 201: "kept"},
    }
    assert collect_sorted(delete_plan.blocking_rows["notes"]) == [(1, 200)]
    assert collect_sorted(delete_plan.remaining["cities"]) == [(2,), (3,)]
    assert collect_sorted(delete_plan.remaining["tickets"], "id") == [
        (200,),
        (201,),
        (300,),
        (900,),
    ]
    assert collect_sorted(
        checks.audit(CASCADE_CHAIN_SCHEMA, chain | delete_plan.remaining)
    ) == [("tickets.parent", "foreign_key", 1)]


def test_id_changes_cascade_unless_restricted_by_foreign_key(spark, warehouse, chain):
    database = Database(warehouse, CASCADE_CHAIN_SCHEMA)
    database.create()
    database.load(chain)
    assert collect_as_dict(database.rejected("tickets"), "id", BROKEN_RULE_COLUMN) == {
        900: "parent:foreign_key"
    }

    requests = [
        (1, "hotels", 20, 21),
        (2, "tickets", 200, 7),
        (3, "tickets", 201, 8),
        (4, "hotels", 10, 40),
    ]
    outcomes_df = database.change_ids(
        create_df(spark, "travel_id_changes", requests), "spring"
    )
    assert collect_as_dict(outcomes_df, "old_id", "outcome") == {
        20: "changed",
        200: "blocked",
        201: "changed",
        10: "taken",
    }
    database.delete("cities", col("id") != 2)
    assert collect_sorted(database["tickets"]) == [(8, 21), (200, 21)]
    assert database.audit().isEmpty()


@pytest.mark.parametrize("table", ["id_changes", "food_types", "hotels"])
def test_id_changes_enforce_constraints_and_resume_after_interruption(
    spark, warehouse, stop_before, table
):
    database = Database(
        warehouse, build_schema(TRAVEL_SCHEMA["food_types"], TRAVEL_SCHEMA["hotels"])
    )
    hotels_df = create_df(
        spark,
        "hotels",
        [{"hotel_id": n, "food_type": n, "room_types": 1} for n in (1, 2)],
    )
    food_types_df = create_df(
        spark, "id bigint, name string, description string", [{"id": 1}, {"id": 2}]
    )
    database.adopt({"food_types": food_types_df, "hotels": hotels_df})
    changes = [
        (1, "food_types", 1, -5),
        (2, "food_types", 2, 3),
        (3, "food_types", 3, 4),
    ]
    requests_df = create_df(spark, "travel_id_changes", changes)
    with stop_before(table):
        database.change_ids(requests_df, "spring")
    outcomes_df = database.change_ids(requests_df, "spring")
    assert collect_as_dict(outcomes_df, "old_id", "outcome") == {
        1: "range",
        2: "changed",
        3: "unknown",
    }
    assert (
        collect_sorted(database["hotels"], "food_type")
        == collect_sorted(database["food_types"], "id")
        == [(1,), (3,)]
    )
    assert database.audit().isEmpty()


def test_room_count_delete_cascades_three_levels_to_tickets(spark, warehouse):
    def create_int_df(columns: str, *rows: tuple):
        return create_df(
            spark, ", ".join(f"{name} int" for name in columns.split()), list(rows)
        )

    base_ticket = {
        "date_and_time_of_flight": NOW,
        "id_countries": 1,
        "id_airport_name": 1,
        "price": 9,
        "payment_methods": 1,
    }
    tickets = [
        base_ticket | {"ticket_id": n, "client_id": 1, "hotel": n} for n in (1, 2, 3)
    ]
    initial_tables = {
        **{
            name: create_int_df("id", (1,))
            for name in ("countries", "airports", "food_types")
        },
        "room_counts": create_int_df("id", (1,), (2,)),
        "room_types": create_int_df("id number_of_rooms", (1, 1), (2, 2), (-3, 2)),
        "hotels": create_int_df("hotel_id food_type room_types", (1, 1, 1), (2, 1, 2)),
        "travellers": create_df(spark, CONTACTS, [(1, "A", PHONE, None)]),
        "tickets": create_df(spark, "tickets", tickets).drop("ticket_issue_date"),
        "ticket_bonuses": create_int_df("id_ticket", (2,)),
    }
    base_edit = {"edited_at": NOW, "firstname": "B", "phone": PHONE}
    edits_df = create_df(
        spark,
        "traveller_edits",
        [base_edit | {"edit_id": 1}, base_edit | {"edit_id": 2, "traveller_id": 1}],
    )
    id_changes_df = create_df(spark, "travel_id_changes", [(1, "countries", 1, 7)])
    deletes_df = create_df(
        spark,
        "travel_deletes",
        [(n, "room_counts", n) for n in (1, 2, 3)] + [(4, "Hotels", 1)],
    )

    journal_df = enforce_travel_schema(
        warehouse, initial_tables, edits_df, id_changes_df, deletes_df, NOW
    )
    assert collect_sorted(
        journal_df.filter("operation != 'load' OR outcome != 'accepted'")
    ) == [
        ("change_ids", "countries", "changed", 1),
        ("delete", "Hotels", "unknown", 1),
        ("delete", "hotels", "deleted", 1),
        ("delete", "hotels", "kept", 1),
        ("delete", "room_counts", "blocked", 1),
        ("delete", "room_counts", "deleted", 1),
        ("delete", "room_counts", "unknown", 1),
        ("delete", "room_types", "deleted", 1),
        ("delete", "room_types", "kept", 1),
        ("delete", "tickets", "blocking", 1),
        ("delete", "tickets", "deleted", 1),
        ("insert", "travellers", "phone:unique", 1),
        ("load", "room_types", "id:range", 1),
        ("load", "tickets", "hotel:foreign_key", 1),
        ("update", "travellers", "applied", 1),
    ]
    assert collect_sorted(
        warehouse.read("tickets"), "ticket_id", "id_countries", "ticket_issue_date"
    ) == [(2, 7, NOW)]


@pytest.mark.parametrize(
    "entries, colliding",
    [
        ([(10, 20)], 20),
        ([(10, 90)], 90),
        ([(10, 5), (20, 5)], 5),
        ([(10, 5), (10, 6)], 10),
        ([(10, None)], None),
    ],
)
def test_detects_id_collisions(spark, chain, entries, colliding):
    id_map_df = create_df(spark, "old_id int, new_id int", entries)
    assert collect_sorted(
        cascades.find_id_collisions(CASCADE_CHAIN_SCHEMA, chain, "hotels", id_map_df)
    ) == [(colliding,)]


def test_reference_time_separates_departed_and_upcoming_flights(spark, tmp_path):
    flights = [
        {
            "ticket_id": n,
            "id_countries": 1,
            "date_and_time_of_flight": datetime(2018, 4, n),
        }
        for n in (1, 2, 3)
    ]
    report_df = departures_so_far(
        spark, write_tables(tmp_path, tickets=flights), now=datetime(2018, 4, 2)
    )
    assert collect_sorted(report_df) == [(1, False, 1), (1, True, 2)]


def test_finds_orphan_keys_with_bounded_partition_size(spark, task_rows):
    child_keys = [*range(12_000), *[-1] * 4000, *[7] * 4000, None]
    tables = {
        "child": create_df(
            spark, "parent_id int", [(key,) for key in child_keys]
        ).coalesce(1),
        "parent": create_df(
            spark, "id bigint", [(key,) for key in [*range(1000), 7, None, 2**40]]
        ),
    }
    orphan_keys_df = checks.find_orphan_keys(
        tables, "child", ForeignKey("parent_id", "parent")
    )
    assert collect_as_dict(orphan_keys_df, "missing_key", "child_rows") == {
        -1: 4000
    } | dict.fromkeys(range(1000, 12_000), 1)
    assert max_partition_rows(orphan_keys_df) <= task_rows
