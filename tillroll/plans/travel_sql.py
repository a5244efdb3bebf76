"""DuckDB SQL for the travel agency reports."""

from tillroll.integrity.travel_schema import BOOKINGS_SCHEMA
from tillroll.plans.quality_sql import build_table_profile_sql
from tillroll.plans.rule_checks_sql import WELL_FORMED_EMAIL, WELL_FORMED_PHONE

DETAIL_COLUMNS = (
    "firstname, lastname, phone, email, address, remark, user_acquisition_channel"
)

_LATEST_EDITS = """(
    SELECT * FROM traveller_edits
    QUALIFY row_number() OVER (PARTITION BY traveller_id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

TRAVEL_TABLES_DESCRIPTION = " UNION ALL ".join(
    build_table_profile_sql(name, table.columns)
    for name, table in BOOKINGS_SCHEMA.items()
)

TICKET_MANIFEST = """
WITH had AS (SELECT id_ticket AS ticket_id, list(DISTINCT status_name) AS names FROM ticket_statuses GROUP BY 1)
SELECT DISTINCT ticket_id, client_id, firstname, lastname, date_and_time_of_flight, id_countries, hotel_name,
    hotel_category, price,
    [s FOR s IN ['отменён', 'завершён', 'в работе', 'новый'] IF list_contains(names, s)][1] AS status_name
FROM tickets LEFT JOIN had USING (ticket_id) LEFT JOIN travellers ON client_id = traveller_id
    LEFT JOIN hotels ON hotel = hotel_id"""

TICKETS_NOT_CANCELLED = """
SELECT * FROM tickets
WHERE NOT EXISTS (SELECT 1 FROM ticket_statuses WHERE id_ticket = ticket_id AND status_name = 'отменён')"""

BOOKING_LEAD_TIMES = """
SELECT CAST(date_and_time_of_flight::DATE - ticket_issue_date::DATE AS INT) AS lead_days,
    count(DISTINCT ticket_id) AS tickets
FROM tickets GROUP BY 1"""

DEPARTURES_SO_FAR = """
SELECT id_countries, epoch(date_and_time_of_flight) <= epoch(now()) AS has_departed,
    count(DISTINCT ticket_id) AS tickets
FROM tickets GROUP BY 1, 2"""

CASCADE_DELETE_IMPACT = """
SELECT city, count(DISTINCT hotel_id) AS hotel_count, count(ticket_id) AS ticket_count,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS ticket_value,
    CAST(coalesce(sum(statuses), 0) AS BIGINT) AS blocking_rows, blocking_rows = 0 AS can_delete
FROM hotels LEFT JOIN (SELECT DISTINCT ticket_id, hotel, price FROM tickets) ON hotel = hotel_id
    LEFT JOIN (SELECT id_ticket, count(*) AS statuses FROM ticket_statuses GROUP BY 1) ON id_ticket = ticket_id
WHERE city IS NOT NULL GROUP BY 1"""

TRAVELLER_DUPLICATE_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT traveller_id, 'phone ' || phone AS contact FROM travellers WHERE phone IS NOT NULL
    UNION ALL SELECT traveller_id, 'email ' || lower(email) FROM travellers WHERE email <> ''),
spokes AS (SELECT traveller_id AS a, min(traveller_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT traveller_id, traveller_id AS origin FROM travellers
    UNION SELECT b, origin FROM reached JOIN links ON a = traveller_id WHERE origin < b)
SELECT traveller_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY 1"""

REACHABLE_TRAVELLERS = f"""
SELECT traveller_id, phone, email FROM travellers WHERE {WELL_FORMED_PHONE} AND {WELL_FORMED_EMAIL}"""

TRAVELLER_CALL_LIST = """
SELECT traveller_id, lastname || ', ' || firstname || ': +' || phone AS contact_line FROM travellers"""

TRAVELLER_TEXT_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, CAST(max(length({column})) AS INT) AS max_characters,
        CAST(max(strlen({column})) AS INT) AS max_bytes
    FROM travellers HAVING count(*) > 0"""
    for column in ("firstname", "lastname", "email", "address", "remark")
)

SIGN_UPS_WITH_DEFAULTS = f"""
SELECT DISTINCT edit_id, edited_at, {DETAIL_COLUMNS}, TIMESTAMP '2018-04-01' AS created_at, NULL::TIMESTAMP AS updated_at
FROM traveller_edits WHERE traveller_id IS NULL"""

SIGN_UP_IDS = f"""
SELECT (SELECT coalesce(max(traveller_id), 0) FROM travellers) + row_number() OVER (ORDER BY edited_at, edit_id)
    AS traveller_id, edited_at, edit_id
FROM ({SIGN_UPS_WITH_DEFAULTS})"""

TRAVELLERS_WITH_LATEST_CONTACTS = f"""
SELECT traveller_id, if(edit_id IS NULL, t.phone, e.phone) AS phone, if(edit_id IS NULL, t.email, e.email) AS email
FROM travellers t LEFT JOIN {_LATEST_EDITS} e USING (traveller_id)"""

CHANGED_TRAVELLERS = f"""
SELECT e.*, created_at, TIMESTAMP '2018-04-01' AS updated_at
FROM (SELECT traveller_id, {DETAIL_COLUMNS} FROM {_LATEST_EDITS} EXCEPT SELECT traveller_id, {DETAIL_COLUMNS} FROM travellers) e
    JOIN travellers USING (traveller_id)"""
