"""Reports on validation rule and key constraint violations in DuckDB SQL."""

_ID_COLUMNS = {
    "travellers": "traveller_id",
    "hotels": "hotel_id",
    "tickets": "ticket_id",
    "ticket_statuses": "id_ticket",
}

# Each entry is (table, rule type, violation predicate template, space-separated columns).
_VALUE_RULES = (
    ("travellers", "required", "{} IS NULL", "firstname phone"),
    ("travellers", "range", "{} < 0", "phone"),
    ("travellers", "length", "length({}) > 100", "firstname lastname email"),
    ("travellers", "length", "strlen({}) > 65535", "address remark"),
    ("hotels", "required", "{} IS NULL", "food_type room_types"),
    ("hotels", "range", "{} NOT BETWEEN 0 AND 4294967295", "food_type room_types"),
    ("hotels", "length", "length({}) > 300", "hotel_name"),
    ("hotels", "length", "strlen({}) > 65535", "address hotel_description"),
    ("tickets", "required", "{} IS NULL", "date_and_time_of_flight price"),
    (
        "tickets",
        "required",
        "{} IS NULL",
        "client_id id_countries id_airport_name hotel payment_methods",
    ),
    (
        "tickets",
        "range",
        "{} < 0",
        "client_id id_countries id_airport_name hotel payment_methods",
    ),
    ("tickets", "range", "{} < 0", "is_there_a_transplant"),
    ("tickets", "range", "abs({}) >= 100000000", "price"),
    ("tickets", "length", "strlen({}) > 65535", "restrictions purpose_of_travel"),
)

CHECK_COLUMNS = " UNION ".join(
    f"""
    SELECT '{table}' AS table_name, {_ID_COLUMNS[table]} AS row_id, '{column}' AS column_name, '{rule}' AS rule
    FROM {table} WHERE {predicate.format(column)}"""
    for table, rule, predicate, columns in _VALUE_RULES
    for column in columns.split()
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS key_name, lower(CAST({column} AS VARCHAR)) AS key_value, count(*) AS row_count,
        min({_ID_COLUMNS[table]}) AS first_row_id
    FROM {table} WHERE {column} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""
    for table, column in (
        ("travellers", "traveller_id"),
        ("travellers", "phone"),
        ("travellers", "email"),
        ("hotels", "hotel_id"),
        ("tickets", "ticket_id"),
    )
)

WELL_FORMED_PHONE = "phone BETWEEN 10000000000 AND 99999999999"

# Normalise digits and the letters of one alphabet (Latin or Cyrillic) to 0, so one simple regex validates the local part.
_WELL_FORMED_LOCAL_PART = " OR ".join(
    f"regexp_full_match(regexp_replace(split_part(email, '@', 1), '[0-9{letters}]', '0', 'g'), '0[0.-]{{0,30}}0?')"
    for letters in ("A-Za-z", "А-я")
)
WELL_FORMED_EMAIL = rf"(({_WELL_FORMED_LOCAL_PART}) AND regexp_full_match(email, '[^@]*@([A-Za-z-]+\.)+[A-Za-z-]{{2,}}'))"


def _build_malformed_contacts_sql(table: str, id_column: str) -> str:
    return f"""
    SELECT {id_column}, 'phone' AS column_name, CAST(phone AS VARCHAR) AS bad_value FROM {table} WHERE NOT {WELL_FORMED_PHONE}
    UNION SELECT {id_column}, 'email', email FROM {table} WHERE NOT {WELL_FORMED_EMAIL} AND email IS NOT NULL"""


CHECK_PATTERNS = _build_malformed_contacts_sql("travellers", "traveller_id")

EDITS_WITH_MALFORMED_CONTACTS = _build_malformed_contacts_sql(
    "traveller_edits", "edit_id"
)

_INVALID_ENUM_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {_ID_COLUMNS[table]} AS row_id, '{column}' AS column_name, {column} AS bad_value
    FROM {table} WHERE NOT regexp_full_match({column}, '{allowed_pattern}')"""
    for table, column, allowed_pattern in (
        ("hotels", "hotel_category", "not category|[*]{1,5}"),
        ("tickets", "need_for_a_visa", "yes|no"),
        ("ticket_statuses", "status_name", "новый|в работе|завершён|отменён"),
    )
)

CHECK_ENUMS = f"""
SELECT table_name, column_name, bad_value, count(*) AS row_count FROM ({_INVALID_ENUM_VALUES}) GROUP BY 1, 2, 3"""

ROWS_WITH_INVALID_ENUMS = f"SELECT DISTINCT * FROM ({_INVALID_ENUM_VALUES})"

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{column}' AS child_column, c.{column} AS missing_key, count(*) AS child_rows
    FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})
    GROUP BY 2"""
    for child, column, parent, parent_key in (
        ("tickets", "client_id", "travellers", "traveller_id"),
        ("tickets", "hotel", "hotels", "hotel_id"),
        ("ticket_statuses", "id_ticket", "tickets", "ticket_id"),
        ("card_transactions", "id_client", "card_accounts", "id_client"),
        ("basket_lines", "id_o", "order_log", "id_o"),
    )
)

LINES_OF_UNKNOWN_PRODUCTS = """
SELECT * FROM basket_lines ANTI JOIN product_values USING (id_prod) WHERE id_prod IS NOT NULL"""
