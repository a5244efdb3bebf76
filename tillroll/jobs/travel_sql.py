"""DuckDB SQL reference queries for the results of the travel jobs."""

from tillroll.plans.rule_checks_sql import WELL_FORMED_PHONE
from tillroll.plans.travel_sql import (
    DETAIL_COLUMNS,
    SIGN_UPS_WITH_DEFAULTS,
    SIGN_UP_IDS,
)

TRAVEL_LOAD_JOB = f"""
WITH by_phone AS (
    SELECT * FROM travellers WHERE firstname IS NOT NULL AND {WELL_FORMED_PHONE}
    QUALIFY traveller_id = min(traveller_id) OVER (PARTITION BY phone)),
people AS (
    SELECT traveller_id FROM by_phone
    QUALIFY email IS NULL OR traveller_id = min(traveller_id) OVER (PARTITION BY lower(email))),
stays AS (
    SELECT hotel_id FROM hotels WHERE food_type IS NOT NULL AND room_types IS NOT NULL
        AND regexp_full_match(coalesce(hotel_category, '*'), 'not category|[*]{{1,5}}')),
trips AS (
    SELECT DISTINCT ticket_id FROM tickets JOIN people ON client_id = traveller_id JOIN stays ON hotel = hotel_id
    WHERE date_and_time_of_flight IS NOT NULL AND id_countries IS NOT NULL AND id_airport_name IS NOT NULL
        AND price IS NOT NULL AND payment_methods IS NOT NULL AND coalesce(need_for_a_visa, 'no') IN ('yes', 'no')),
states AS (
    SELECT id_ticket FROM ticket_statuses JOIN trips ON id_ticket = ticket_id
    WHERE status_name IS NULL OR status_name IN ('новый', 'в работе', 'завершён', 'отменён'))
SELECT *, offered - accepted AS rejected FROM (
    SELECT 'travellers' AS table_name, count(*) AS offered, (SELECT count(*) FROM people) AS accepted FROM travellers
    UNION ALL SELECT 'hotels', count(*), (SELECT count(*) FROM stays) FROM hotels
    UNION ALL SELECT 'tickets', count(*), (SELECT count(*) FROM trips) FROM tickets
    UNION ALL SELECT 'ticket_statuses', count(*), (SELECT count(*) FROM states) FROM ticket_statuses)"""

DELETE_CHANNEL_TRAVELLERS = """
WITH asked AS (SELECT traveller_id FROM travellers WHERE user_acquisition_channel = 7),
trips AS (
    SELECT DISTINCT ticket_id, traveller_id, EXISTS (SELECT 1 FROM ticket_statuses WHERE id_ticket = ticket_id) AS held
    FROM tickets JOIN asked ON client_id = traveller_id)
SELECT 'travellers' AS table_name, traveller_id AS row_id, if(bool_or(held), 'blocked', 'deleted') AS outcome
FROM asked LEFT JOIN trips USING (traveller_id) GROUP BY 2
UNION ALL
SELECT 'tickets', ticket_id, if(held, 'blocking', if(bool_or(held) OVER (PARTITION BY traveller_id), 'kept', 'deleted'))
FROM trips"""

TRAVELLER_REGISTRATION = f"""
SELECT traveller_id, edit_id, firstname, phone, email, created_at, updated_at
FROM ({SIGN_UP_IDS}) JOIN ({SIGN_UPS_WITH_DEFAULTS}) USING (edit_id)"""

TRAVELLER_EDIT_MERGE = f"""
WITH states AS (
    SELECT traveller_id, NULL::TIMESTAMP AS edited_at, NULL::BIGINT AS edit_id, {DETAIL_COLUMNS} FROM travellers
    UNION SELECT traveller_id, edited_at, edit_id, {DETAIL_COLUMNS} FROM traveller_edits),
walked AS (
    SELECT *, ({DETAIL_COLUMNS}) IS DISTINCT FROM lag(({DETAIL_COLUMNS})) OVER w AS changes,
        lead(edit_id) OVER w IS NULL AS is_last
    FROM states WINDOW w AS (PARTITION BY traveller_id ORDER BY edited_at NULLS FIRST, edit_id)),
stamped AS (SELECT *, max(edited_at) FILTER (changes) OVER (PARTITION BY traveller_id) AS stamp FROM walked)
SELECT traveller_id, {DETAIL_COLUMNS}, created_at, coalesce(stamp, updated_at) AS updated_at
FROM stamped JOIN (SELECT traveller_id, created_at, updated_at FROM travellers) USING (traveller_id) WHERE is_last"""

_EMAIL_PATTERN = "([A-Za-z0-9][A-Za-z0-9.-]{0,30}[A-Za-z0-9]?|[А-я0-9][А-я0-9.-]{0,30}[А-я0-9]?)@([A-Za-z-]+[.])+[A-Za-z-]{2,}"

TRAVELLER_EDIT_SCREENING_JOB = f"""
WITH checked AS (
    SELECT *, row({DETAIL_COLUMNS}) AS details, CASE
        WHEN traveller_id NOT IN (SELECT traveller_id FROM travellers) THEN 'unknown'
        WHEN firstname IS NULL OR phone IS NULL THEN 'required'
        WHEN greatest(length(firstname), length(lastname), length(email)) > 100
            OR greatest(strlen(address), strlen(remark)) > 65535 THEN 'length'
        WHEN phone NOT BETWEEN 10000000000 AND 99999999999 OR NOT regexp_full_match(email, '{_EMAIL_PATTERN}') THEN 'pattern'
        WHEN user_acquisition_channel IS NOT NULL AND NOT EXISTS (
            FROM travel_lookups WHERE table_name = 'channels' AND id = user_acquisition_channel) THEN 'reference'
        END AS fault
    FROM (SELECT DISTINCT * FROM traveller_edits WHERE traveller_id IS NOT NULL)),
judged AS (
    SELECT * REPLACE (coalesce(fault, CASE WHEN EXISTS (
            FROM travellers t
            WHERE t.traveller_id != e.traveller_id AND (t.phone = e.phone OR lower(t.email) = lower(e.email)))
        OR EXISTS (
            FROM checked o
            WHERE o.fault IS NULL AND (o.edited_at, o.edit_id) < (e.edited_at, e.edit_id)
                AND o.traveller_id != e.traveller_id AND (o.phone = e.phone OR lower(o.email) = lower(e.email)))
        THEN 'unique' END) AS fault)
    FROM checked e),
outcomes AS (
    SELECT edit_id, traveller_id, edited_at, updated_at, coalesce(fault, if(
        details IS NOT DISTINCT FROM coalesce(
            lag(details) OVER (PARTITION BY traveller_id, fault ORDER BY edited_at, edit_id), original),
        'unchanged', 'applied')) AS outcome
    FROM judged LEFT JOIN (SELECT traveller_id, updated_at, row({DETAIL_COLUMNS}) AS original FROM travellers)
    USING (traveller_id))
SELECT edit_id, traveller_id, outcome,
    coalesce(max(edited_at) FILTER (outcome = 'applied') OVER (PARTITION BY traveller_id), updated_at) AS updated_at
FROM outcomes"""

TRAVEL_ID_CHANGE_JOB = """
WITH requests AS (SELECT DISTINCT * FROM travel_id_changes),
ids(parent, id) AS (
    SELECT table_name, id FROM travel_lookups WHERE table_name IN (
        'channels', 'room_counts', 'cities', 'food_types', 'room_types', 'countries', 'airports', 'tours')
    UNION SELECT 'travellers', traveller_id FROM travellers UNION SELECT 'hotels', hotel_id FROM hotels),
followers(parent, id) AS (
    SELECT 'channels', user_acquisition_channel FROM travellers
    UNION ALL SELECT 'room_counts', number_of_rooms FROM travel_lookups WHERE table_name = 'room_types'
    UNION ALL SELECT unnest(['cities', 'food_types', 'room_types']), unnest([city, food_type, room_types]) FROM hotels
    UNION ALL SELECT unnest(['travellers', 'countries', 'airports', 'hotels', 'tours']),
        unnest([client_id, id_countries, id_airport_name, hotel, name_travel]) FROM tickets),
blockers(parent, id) AS (
    SELECT 'travellers', id_client FROM travel_links WHERE table_name = 'group_members'
    UNION SELECT unnest(['countries', 'airports']), unnest([id_countries, id_airport_name])
        FROM travel_lookups WHERE table_name = 'country_airports'
    UNION SELECT unnest(['countries', 'airports']), unnest([transfer_in_the_country, transfer_in_the_airport])
        FROM travel_lookups WHERE table_name = 'transfers'),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM ids WHERE parent = table_name AND id = old_id) THEN 'unknown'
        WHEN new_id IS NULL OR CASE
            WHEN table_name IN ('channels', 'room_counts', 'cities', 'tours') THEN TRY_CAST(new_id AS INT) IS NULL
            WHEN table_name IN ('food_types', 'room_types') THEN TRY_CAST(new_id AS UINTEGER) IS NULL
            ELSE new_id < 0 END THEN 'range'
        WHEN EXISTS (FROM ids WHERE parent = table_name AND id = new_id) THEN 'taken'
        WHEN EXISTS (
            FROM requests o WHERE o.table_name = r.table_name AND o.change_id < r.change_id
                AND (o.old_id = r.old_id OR o.new_id = r.new_id)) THEN 'conflict'
        WHEN EXISTS (FROM blockers WHERE parent = table_name AND id = old_id) THEN 'blocked'
        ELSE 'changed' END AS outcome
    FROM requests r)
SELECT change_id, table_name, outcome,
    (SELECT count(*) FROM followers WHERE outcome = 'changed' AND parent = table_name AND id = old_id) AS child_rows
FROM judged"""
