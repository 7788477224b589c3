"""Shared DuckDB subqueries used to build the SQL equivalents of the named queries."""

TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"
RECEIVED_UNIX = "CAST(floor(epoch(received_at)) AS BIGINT)"
STATUSES = "('ENTERING', 'PARKED', 'MOVING', 'EXITING')"
MEASURES = "parked_duration_minutes, parked_blocks, total_cost"
CHANGELOG_COLUMNS = f"seq, site_id, event_unix, license_plate, location, status, action, {MEASURES}, event_type"


def as_of(table: str) -> str:
    return f"(SELECT max({RECEIVED_UNIX}) FROM {table})"


def valid_epoch_or_null(epoch_seconds: str) -> str:
    return (
        f"CASE WHEN {epoch_seconds} BETWEEN 1 AND 4000000000 THEN {epoch_seconds} END"
    )


def local_date(epoch_seconds: str) -> str:
    return f"CAST(make_timestamp(({epoch_seconds} + 25200) * 1000000) AS DATE)"


def billable_blocks(seconds: str) -> str:
    return f"CAST(ceil(({seconds}) / 600) AS INT)"


def wall_clock_seconds(text: str) -> str:
    parsed = f"try_strptime({text}, {TIME_FORMAT})"
    is_valid = f"strftime({parsed}, {TIME_FORMAT}) = {text} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN CAST(epoch({parsed}) AS BIGINT) END"


def with_json_body(messages: str) -> str:
    """Build a subquery that adds `body`: the payload if it is a valid JSON object, else null.

    DuckDB accepts NaN, Infinity and trailing commas, which are invalid JSON, so they are
    rejected explicitly.
    """
    masked_payload = r"""regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""(
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{{]')
                        AND NOT regexp_matches({masked_payload}, '(?i)nan|inf|,\s*[]}}]')
                       THEN payload END AS body
        FROM {messages}
    )"""


def json_integer(field: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN TRY_CAST(body ->> '$.{field}' AS {sql_type}) END"
    )


DECODED_EVENTS = f"""(
    SELECT seq, site_id, received_at, body IS NOT NULL AS is_json_object,
           body ->> '$.timestamp' AS timestamp_text,
           {json_integer("timestamp_unix")} AS timestamp_unix,
           body ->> '$.license_plate' AS license_plate,
           body ->> '$.location' AS location,
           body ->> '$.status_code' AS status_code
    FROM {with_json_body("event_messages")}
)"""

DECODED_RESULTS = f"""(
    SELECT seq, site_id, received_at,
           coalesce(body ->> '$.timestamp', '') AS timestamp_text,
           {json_integer("timestamp_unix")} AS timestamp_unix,
           coalesce(body ->> '$.license_plate', '') AS license_plate,
           coalesce(body ->> '$.location', '') AS location,
           coalesce(body ->> '$.status', '') AS status,
           coalesce(body ->> '$.action', '') AS action,
           CASE WHEN json_type(body, '$.parked_duration_minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(TRY_CAST(body ->> '$.parked_duration_minutes' AS DOUBLE))
                THEN TRY_CAST(body ->> '$.parked_duration_minutes' AS DOUBLE)
                ELSE 0 END AS parked_duration_minutes,
           coalesce({json_integer("parked_blocks", "INT")}, 0) AS parked_blocks,
           coalesce({json_integer("total_cost")}, 0) AS total_cost,
           coalesce(body ->> '$.event_type', 'vehicle_event') AS event_type
    FROM {with_json_body("result_messages")}
    WHERE body IS NOT NULL
)"""


def valid_events(raw_events: str) -> str:
    return f"""(
        SELECT seq, site_id, received_at, license_plate, location, status_code,
               coalesce({valid_epoch_or_null("timestamp_unix")}, {valid_epoch_or_null("text_unix")}) AS event_unix,
               {RECEIVED_UNIX} - event_unix AS delay_seconds
        FROM (SELECT *, {wall_clock_seconds("timestamp_text")} - 25200 AS text_unix FROM {raw_events})
        WHERE license_plate IS NOT NULL AND location IS NOT NULL AND status_code IS NOT NULL
          AND event_unix IS NOT NULL
    )"""


def drop_late_rows(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE {RECEIVED_UNIX} - event_unix <= 600)"


def ledger(events: str, order: str = "event_unix, seq") -> str:
    """Build the billing changelog subquery, including `visit_no`, `spell_no` and `elapsed`."""
    return f"""(
        WITH placed AS (
            SELECT *, status_code AS status, coalesce(
                last_value(nullif(status_code, 'MOVING') IGNORE NULLS) OVER (
                    PARTITION BY license_plate ORDER BY {order}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ) <> 'EXITING', false) AS inside
            FROM {events}
            WHERE status_code IN {STATUSES}
        ), accepted AS (
            SELECT *, sum(CAST(NOT inside AS INT)) OVER plate AS visit_no,
                   CASE WHEN status = 'ENTERING' THEN 'vehicle_entered'
                        WHEN status = 'MOVING' THEN 'vehicle_moving'
                        WHEN status = 'EXITING' THEN 'vehicle_exiting'
                        WHEN lag(status) OVER plate = 'PARKED' THEN 'parking_updated'
                        ELSE 'vehicle_parked' END AS action
            FROM placed
            WHERE status = 'PARKED' OR (status = 'ENTERING') <> inside
            WINDOW plate AS (PARTITION BY license_plate ORDER BY {order})
        ), timed AS (
            SELECT *, sum(CAST(action = 'vehicle_parked' AS INT)) OVER visit AS spell_no,
                   coalesce(event_unix - last_value(
                       CASE WHEN action = 'vehicle_parked' THEN event_unix END IGNORE NULLS
                   ) OVER visit, 0) AS elapsed
            FROM accepted
            WINDOW visit AS (PARTITION BY license_plate, visit_no ORDER BY {order})
        ), priced AS (
            SELECT *, last_value(
                CASE action WHEN 'vehicle_parked' THEN 1 WHEN 'vehicle_moving' THEN NULL
                            ELSE {billable_blocks("elapsed")} END IGNORE NULLS
            ) OVER (PARTITION BY license_plate ORDER BY {order}) AS parked_blocks
            FROM timed
        )
        SELECT *, elapsed / 60 AS parked_duration_minutes,
               CAST(parked_blocks AS BIGINT) * 10000 AS total_cost, 'vehicle_event' AS event_type
        FROM priced
    )"""


def bills(ledger_entries: str) -> str:
    return f"""(
        SELECT seq, site_id, location, license_plate, event_unix AS exit_unix,
               elapsed AS billed_seconds, parked_blocks, total_cost
        FROM {ledger_entries}
        WHERE action = 'vehicle_exiting'
    )"""


def spells(ledger_entries: str) -> str:
    return f"""(
        SELECT first(seq ORDER BY event_unix, seq) AS spell_seq,
               first(site_id ORDER BY event_unix, seq) AS site_id,
               first(location ORDER BY event_unix, seq) AS location,
               license_plate,
               min(event_unix) AS start_unix,
               min(event_unix) FILTER (status <> 'PARKED') AS end_unix,
               first(action ORDER BY event_unix, seq) FILTER (status <> 'PARKED') AS ended_by,
               count(*) FILTER (action = 'parking_updated') AS updates
        FROM {ledger_entries}
        WHERE spell_no > 0
        GROUP BY license_plate, visit_no, spell_no
    )"""


def vehicle_state(ledger_entries: str) -> str:
    return f"""
        SELECT license_plate,
               last(site_id ORDER BY event_unix, seq) FILTER (status <> 'MOVING') AS site_id,
               last(location ORDER BY event_unix, seq) FILTER (status <> 'MOVING') AS location,
               last(status ORDER BY event_unix, seq) AS status,
               to_timestamp(max(event_unix) FILTER (action = 'vehicle_parked'))
                   AS parked_start_time,
               to_timestamp(max(event_unix)) AS last_update_time,
               last(parked_blocks ORDER BY event_unix, seq) AS parked_blocks,
               last(total_cost ORDER BY event_unix, seq) AS total_cost
        FROM {ledger_entries}
        GROUP BY license_plate, visit_no
        HAVING NOT bool_or(action = 'vehicle_exiting')
    """


def full_changelog(ledger_entries: str, as_of_unix: str) -> str:
    return f"""(
        WITH entries AS MATERIALIZED {ledger_entries}, ticks AS (
            SELECT spell_seq AS seq, license_plate, start_unix,
                   unnest(generate_series(start_unix + 60, least(end_unix - 1, {as_of_unix}), 60)) AS unix
            FROM {spells("entries")}
        ), merged AS (
            SELECT {CHANGELOG_COLUMNS} FROM entries
            UNION ALL
            SELECT seq, NULL, unix, license_plate, NULL, 'PARKED', 'periodic_update',
                   (unix - start_unix) / 60, {billable_blocks("unix - start_unix")}, NULL, 'timer_event'
            FROM ticks
        ), carried AS (
            SELECT * REPLACE (
                last_value(site_id IGNORE NULLS) OVER plate AS site_id,
                last_value(location IGNORE NULLS) OVER plate AS location,
                last_value(CASE WHEN status <> 'MOVING' THEN parked_blocks END IGNORE NULLS)
                    OVER plate AS parked_blocks
            )
            FROM merged
            WINDOW plate AS (
                PARTITION BY license_plate ORDER BY event_unix, event_type = 'timer_event', seq
            )
        )
        SELECT * REPLACE (CAST(parked_blocks AS BIGINT) * 10000 AS total_cost) FROM carried
    )"""


def timed_results(results: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    return f"""(
        WITH shown AS (
            SELECT DISTINCT *,
                   CASE WHEN regexp_full_match(timestamp_text, '{timestamp_pattern}')
                        THEN replace(left(timestamp_text, 19), 'T', ' ') END AS shown,
                   regexp_extract(timestamp_text, '(Z|[+-]..:..)$') AS zone
            FROM {results}
        )
        SELECT *, {wall_clock_seconds("shown")} - CASE zone WHEN '' THEN 25200 WHEN 'Z' THEN 0
                   ELSE TRY_CAST(zone[1:3] AS INT) * 3600
                        + TRY_CAST(zone[1] || zone[5:6] AS INT) * 60
               END AS text_unix,
               coalesce({valid_epoch_or_null("timestamp_unix")}, {valid_epoch_or_null("text_unix")}, {RECEIVED_UNIX})
                   AS event_unix
        FROM shown
    )"""


def valid_results(results: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT seq, site_id, received_at, location, event_unix, action, event_type,
                   coalesce(nullif(regexp_extract(license_plate, '[''"]([^''"]+)[''"]', 1), ''),
                            trim(license_plate, '(),"''')) AS license_plate,
                   CASE WHEN event_type NOT IN ('vehicle_event', 'timer_event') THEN NULL
                        WHEN action = 'vehicle_entered' THEN 'enter'
                        WHEN action = 'vehicle_exiting' THEN 'delete'
                        WHEN action IN ('vehicle_parked', 'parking_updated', 'periodic_update')
                        THEN 'upsert' END AS op,
                   if(isfinite(parked_duration_minutes), parked_duration_minutes, 0)
                       AS parked_duration_minutes,
                   coalesce(parked_blocks, 0) AS parked_blocks,
                   coalesce(total_cost, 0) AS total_cost
            FROM {results}
        )
        WHERE license_plate <> '' AND location <> ''
    )"""


def slot_history(results: str, order: str = "event_unix, seq") -> str:
    """Build a subquery of slot changes with the new state, `start_unix` and previous `occupant`."""
    return f"""(
        WITH stored AS (
            SELECT * REPLACE (
                       if(op = 'upsert', parked_duration_minutes, 0) AS parked_duration_minutes,
                       if(op = 'upsert', parked_blocks, 0) AS parked_blocks,
                       if(op = 'upsert', total_cost, 0) AS total_cost
                   ),
                   total_cost AS reported_cost,
                   if(op = 'enter', 'ENTERING', 'PARKED') AS status,
                   lag(CASE WHEN op <> 'delete' THEN license_plate END) OVER slot AS occupant,
                   lead(op) OVER slot AS next_op,
                   lead(event_unix) OVER slot AS next_unix
            FROM {results}
            WHERE op IS NOT NULL
            WINDOW slot AS (PARTITION BY site_id, location ORDER BY {order})
        ), numbered AS (
            SELECT *, sum(CAST(op = 'enter' OR occupant IS NULL AS INT))
                          OVER (PARTITION BY site_id, location ORDER BY {order}) AS tenancy_no
            FROM stored
        )
        SELECT *, first_value(event_unix) OVER (
                   PARTITION BY site_id, location, tenancy_no ORDER BY {order}
               ) AS start_unix
        FROM numbered
    )"""


def slot_map(history: str) -> str:
    return f"""(
        SELECT site_id, location, license_plate, status, start_unix,
               event_unix AS last_update_unix, {MEASURES}
        FROM {history}
        WHERE next_op IS NULL AND op <> 'delete'
    )"""


def live_snapshot(occupancy: str, as_of_unix: str) -> str:
    billed_blocks = f"if(status = 'PARKED', greatest({billable_blocks(f'{as_of_unix} - start_unix')}, 1), 0)"
    return f"""(
        SELECT * REPLACE (
            if(status = 'PARKED', ({as_of_unix} - start_unix) / 60, 0) AS parked_duration_minutes,
            {billed_blocks} AS parked_blocks,
            CAST({billed_blocks} AS BIGINT) * 10000 AS total_cost
        )
        FROM {occupancy}
    )"""


def receipts(history: str) -> str:
    return f"""(
        SELECT seq, site_id, location, occupant AS license_plate, event_unix AS exit_unix,
               (event_unix - start_unix) / 60 AS final_duration_minutes,
               greatest({billable_blocks("event_unix - start_unix")}, 1) AS final_blocks,
               CAST(final_blocks AS BIGINT) * 10000 AS final_cost
        FROM {history}
        WHERE op = 'delete' AND occupant IS NOT NULL
    )"""


SLOTS = """(
    WITH levels AS (
        SELECT DISTINCT site_id, coalesce(per_floor, 10) AS per_floor,
               unnest(regexp_extract_all(coalesce(floors, 'ABCDEF'), '(?s).')) AS floor_code
        FROM sites
    )
    SELECT site_id, floor_code, CAST(n AS INT) AS position_no, floor_code || n AS location
    FROM (SELECT *, unnest(generate_series(1, per_floor)) AS n FROM levels)
)"""


def lot_statistics(
    results: str, as_of_unix: str, order: str = "event_unix, seq"
) -> str:
    return f"""
        WITH results AS MATERIALIZED {results},
             occupancy AS MATERIALIZED {slot_map(slot_history("results", order))},
             live AS {live_snapshot("occupancy", as_of_unix)},
             slots AS {SLOTS}
        SELECT site_id, total_locations, occupied_count,
               total_locations - occupied_count AS available_count,
               CAST(coalesce(reported, 0) AS BIGINT) AS reported_revenue,
               CAST(coalesce(owed, 0) AS BIGINT) AS live_revenue, messages_processed
        FROM (
            SELECT site_id,
                   (SELECT count(*) FROM slots WHERE site_id = s.site_id) AS total_locations,
                   (SELECT count(*) FROM occupancy WHERE site_id = s.site_id) AS occupied_count,
                   (SELECT sum(total_cost) FROM occupancy WHERE site_id = s.site_id) AS reported,
                   (SELECT sum(total_cost) FROM live WHERE site_id = s.site_id) AS owed,
                   (SELECT count(*) FROM results WHERE site_id = s.site_id) AS messages_processed
            FROM sites AS s
        )
    """


EVENTS = valid_events("camera_events")
EVENTS_AS_OF = as_of("camera_events")
TOPIC_EVENTS = valid_events(DECODED_EVENTS)
LEDGER = ledger(EVENTS)
BILLS = bills(LEDGER)
SPELLS = spells(LEDGER)

RESULTS = valid_results(timed_results("result_records"))
RESULTS_AS_OF = as_of("result_records")
TOPIC_RESULTS = valid_results(timed_results(DECODED_RESULTS))
HISTORY = slot_history(RESULTS)
SLOT_MAP = slot_map(HISTORY)

MESSAGES = (
    "(SELECT * FROM event_messages UNION ALL BY NAME SELECT * FROM result_messages)"
)
