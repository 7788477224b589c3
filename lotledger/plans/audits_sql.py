"""DuckDB reference SQL for the queries in `audits`.

These statements implement the definitions as directly as possible and only suit small tables.
"""

from lotledger.plans import billing_sql
from lotledger.plans import inputs_sql as sql

TRANSITION_AUDIT = f"""
    SELECT previous_status, current_status,
           CASE WHEN previous_status IS NULL THEN current_status = 'ENTERING'
                WHEN previous_status = 'ENTERING' THEN current_status = 'PARKED'
                WHEN previous_status = 'PARKED' THEN current_status IN ('PARKED', 'MOVING')
                WHEN previous_status = 'MOVING' THEN current_status = 'EXITING'
                WHEN previous_status = 'EXITING' THEN current_status = 'ENTERING'
                ELSE false END AS legal,
           count(*) AS transitions
    FROM (
        SELECT status_code AS current_status, lag(status_code)
                   OVER (PARTITION BY license_plate ORDER BY event_unix, seq) AS previous_status
        FROM {sql.EVENTS}
    )
    GROUP BY previous_status, current_status
"""

IGNORED_EVENTS = f"""
    SELECT seq, site_id, event_unix, license_plate, location, status_code,
           CASE status_code WHEN 'ENTERING' THEN 'repeated_entry' WHEN 'MOVING' THEN 'orphan_move'
                            WHEN 'EXITING' THEN 'orphan_exit' ELSE 'unknown_status' END AS reason
    FROM {sql.EVENTS} ANTI JOIN {sql.LEDGER} USING (seq)
"""

ABSENT_VEHICLES = f"""
    SELECT license_plate, max(event_unix) AS last_seen_unix
    FROM (SELECT DISTINCT license_plate FROM known_plates WHERE license_plate <> '')
    LEFT JOIN {sql.EVENTS} USING (license_plate)
    WHERE license_plate NOT IN (SELECT license_plate FROM ({billing_sql.VEHICLE_STATE}))
    GROUP BY license_plate
"""

SLOT_CONFLICTS = f"""
    WITH spans AS MATERIALIZED (
        SELECT * REPLACE (coalesce(end_unix, {sql.EVENTS_AS_OF}) AS end_unix) FROM {sql.SPELLS}
    )
    SELECT a.spell_seq AS first_seq, b.spell_seq AS second_seq, site_id, location,
           a.license_plate AS first_plate, b.license_plate AS second_plate,
           greatest(a.start_unix, b.start_unix) AS overlap_start_unix,
           least(a.end_unix, b.end_unix) - overlap_start_unix AS overlap_seconds
    FROM spans AS a JOIN spans AS b USING (site_id, location)
    WHERE a.spell_seq < b.spell_seq AND a.license_plate <> b.license_plate AND overlap_seconds > 0
"""

PLATE_AT_TWO_SITES = f"""
    SELECT license_plate, count(*) AS jumps,
           len(list_distinct(list(site_id) || list(previous_site))) AS sites_involved,
           min(gap) AS shortest_gap_seconds,
           min(event_unix) AS first_jump_unix, max(event_unix) AS last_jump_unix
    FROM (
        SELECT *, lag(site_id) OVER plate AS previous_site,
               event_unix - lag(event_unix) OVER plate AS gap
        FROM {sql.EVENTS}
        WHERE license_plate NOT IN ('NOREAD', '')
        WINDOW plate AS (PARTITION BY license_plate ORDER BY event_unix, seq)
    )
    WHERE site_id <> previous_site AND gap <= 600
    GROUP BY license_plate
"""

UNBILLED_SPELLS = f"""
    WITH entries AS MATERIALIZED {sql.LEDGER}, outcomes AS (
        SELECT seq AS spell_seq,
               lead(action) OVER (PARTITION BY license_plate ORDER BY event_unix, seq) AS outcome
        FROM entries
        WHERE action IN ('vehicle_parked', 'vehicle_exiting')
    )
    SELECT spell_seq, site_id, license_plate, start_unix, end_unix,
           if(outcome IS NULL, 'no_exit', 'clock_restarted') AS reason,
           {sql.billable_blocks("end_unix - start_unix")} AS unbilled_blocks,
           CAST(unbilled_blocks AS BIGINT) * 10000 AS unbilled_cost
    FROM {sql.spells("entries")} JOIN outcomes USING (spell_seq)
    WHERE ended_by = 'vehicle_moving' AND outcome IS DISTINCT FROM 'vehicle_exiting'
"""

LATE_EVENT_CORRECTIONS = f"""
    SELECT seq, site_id, license_plate, exit_unix,
           CASE WHEN live.total_cost IS NULL THEN 'added'
                WHEN settled.total_cost IS NULL THEN 'withdrawn' ELSE 'repriced' END AS kind,
           live.total_cost AS live_cost, settled.total_cost AS final_cost,
           coalesce(settled.total_cost, 0) - coalesce(live.total_cost, 0) AS correction
    FROM {sql.bills(sql.ledger(sql.drop_late_rows(sql.EVENTS)))} AS live
    FULL JOIN {sql.BILLS} AS settled USING (seq, site_id, license_plate, exit_unix)
    WHERE live.total_cost IS DISTINCT FROM settled.total_cost
"""

FEED_STATISTICS = f"""
    SELECT site_id, count(*) AS event_count, max(event_unix) - min(event_unix) AS elapsed_seconds,
           60 * event_count / nullif(elapsed_seconds, 0) AS events_per_minute,
           coalesce(max(active), 0) AS active_vehicles
    FROM {sql.EVENTS} LEFT JOIN (
        SELECT site_id, count(*) AS active FROM ({billing_sql.VEHICLE_STATE}) GROUP BY site_id
    ) USING (site_id)
    GROUP BY site_id
"""

ARRIVAL_DELAY_REPORT = f"""
    SELECT site_id, count(*) AS event_count, count(*) FILTER (delay_seconds > 600) AS late_events,
           list_sort(list(delay_seconds))[(count(*) * 50 + 99) // 100] AS median_delay,
           list_sort(list(delay_seconds))[(count(*) * 99 + 99) // 100] AS p99_delay,
           max(delay_seconds) AS max_delay, count(*) FILTER (newest > event_unix) AS out_of_order
    FROM (
        SELECT *, max(event_unix)
                      OVER (PARTITION BY license_plate ORDER BY received_at, seq) AS newest
        FROM {sql.EVENTS}
    )
    GROUP BY site_id
"""

CLOCK_OFFSET_AUDIT = f"""
    SELECT site_id, offset_seconds, count(*) AS event_count, min(timestamp_unix) AS first_unix,
           max(timestamp_unix) AS last_unix, offset_seconds = 25200 AS is_expected
    FROM (
        SELECT *, {sql.wall_clock_seconds("timestamp_text")} - {sql.valid_epoch_or_null("timestamp_unix")}
                      AS offset_seconds
        FROM camera_events
    )
    WHERE offset_seconds IS NOT NULL
    GROUP BY site_id, offset_seconds
"""


def _one_edit_match(longer: str, other: str, kept: int) -> str:
    """Build a SQL predicate that tests whether two strings differ by one code point edit.

    `kept=1` matches a substitution, and `kept=0` matches a deletion from `longer`.
    """
    return f"""(
        length({longer}) = length({other}) + 1 - {kept} AND {longer} <> {other}
        AND len(list_filter(range(length({longer})), lambda i:
            left({longer}, i) = left({other}, i)
            AND substr({longer}, i + 2) = substr({other}, i + 1 + {kept}))) > 0
    )"""


UNKNOWN_PLATE_MATCHES = f"""
    WITH unlisted AS (
        SELECT site_id, license_plate, count(*) AS sightings
        FROM {sql.EVENTS} ANTI JOIN known_plates USING (license_plate)
        WHERE license_plate NOT IN ('NOREAD', '')
        GROUP BY site_id, license_plate
    ), listed AS (
        SELECT DISTINCT site_id, license_plate AS known_plate
        FROM known_plates
        WHERE license_plate <> ''
    )
    SELECT site_id, license_plate, known_plate,
           count(*) OVER (PARTITION BY site_id, license_plate) AS candidates, sightings
    FROM unlisted JOIN listed USING (site_id)
    WHERE {_one_edit_match("license_plate", "known_plate", kept=1)}
       OR {_one_edit_match("license_plate", "known_plate", kept=0)}
       OR {_one_edit_match("known_plate", "license_plate", kept=0)}
"""

MISREAD_PLATE_GROUPS = f"""
    WITH RECURSIVE sighted AS MATERIALIZED {sql.EVENTS}, neighbours AS MATERIALIZED (
        SELECT DISTINCT a.license_plate AS plate, b.license_plate AS other
        FROM sighted AS a JOIN sighted AS b USING (site_id, location)
        WHERE abs(a.event_unix - b.event_unix) <= 600
    ), links AS MATERIALIZED (
        SELECT * FROM neighbours WHERE {_one_edit_match("plate", "other", kept=1)}
    ), reached AS (
        SELECT * FROM links
        UNION
        SELECT reached.plate, links.other FROM reached JOIN links ON links.plate = reached.other
    ), seen AS (
        SELECT license_plate AS other, count(*) AS n FROM sighted GROUP BY license_plate
    )
    SELECT plate AS license_plate, max(n) FILTER (other = plate) AS sightings,
           first(other ORDER BY n DESC, other) AS group_plate, count(*) AS group_size
    FROM reached JOIN seen USING (other)
    GROUP BY plate
"""

_REPAIRED_EVENTS = f"""(
    SELECT * REPLACE (coalesce(group_plate, license_plate) AS license_plate)
    FROM {sql.EVENTS} LEFT JOIN ({MISREAD_PLATE_GROUPS}) USING (license_plate)
)"""

BILLS_AFTER_PLATE_REPAIR = f"""
    SELECT repaired.*, raw.license_plate AS read_plate, original.total_cost AS original_cost
    FROM {sql.bills(sql.ledger(_REPAIRED_EVENTS))} AS repaired
    JOIN camera_events AS raw USING (seq)
    LEFT JOIN {sql.BILLS} AS original USING (seq)
"""

GHOST_SLOTS = f"""
    WITH newest AS (
        SELECT license_plate, site_id AS latest_site_id, location AS latest_location,
               op AS latest_op, event_unix AS latest_unix
        FROM {sql.RESULTS}
        WHERE op IS NOT NULL AND license_plate <> 'NOREAD'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY license_plate ORDER BY event_unix DESC, seq DESC
        )
    )
    SELECT site_id, location, license_plate, last_update_unix, total_cost,
           latest_site_id, latest_location, latest_op, latest_unix
    FROM {sql.SLOT_MAP} JOIN newest USING (license_plate)
    WHERE site_id <> latest_site_id OR location <> latest_location
"""

BOARD_ARRIVAL_ORDER_ERRORS = f"""
    SELECT site_id, location,
           t.license_plate AS true_plate, t.status AS true_status,
           t.start_unix AS true_start_unix, t.total_cost AS true_cost,
           s.license_plate AS shown_plate, s.status AS shown_status,
           s.start_unix AS shown_start_unix, s.total_cost AS shown_cost
    FROM {sql.SLOT_MAP} AS t
    FULL JOIN {sql.slot_map(sql.slot_history(sql.RESULTS, order="received_at, seq"))} AS s
        USING (site_id, location)
    WHERE true_plate IS DISTINCT FROM shown_plate OR true_status <> shown_status
       OR true_start_unix <> shown_start_unix OR true_cost <> shown_cost
"""

RECEIPT_RECONCILIATION = f"""
    SELECT seq, bill.site_id, bill.location,
           bill.license_plate AS billed_plate, bill.total_cost AS billed_cost,
           receipt.license_plate AS receipt_plate, final_cost AS receipt_cost,
           final_cost - bill.total_cost AS difference,
           CASE WHEN final_cost IS NULL THEN 'no_receipt'
                WHEN billed_plate <> receipt_plate THEN 'other_plate'
                WHEN difference <> 0 THEN 'cost_differs' ELSE 'equal' END AS outcome
    FROM {sql.RESULTS} AS bill LEFT JOIN {sql.receipts(sql.HISTORY)} AS receipt USING (seq)
    WHERE op = 'delete'
"""

RESULT_PRICE_AUDIT = """
    SELECT DISTINCT seq, site_id, action,
           CASE WHEN isfinite(parked_duration_minutes) IS NOT TRUE
                  OR parked_blocks IS NULL OR total_cost IS NULL THEN 'missing_measure'
                WHEN parked_duration_minutes < 0 THEN 'negative_duration'
                WHEN parked_blocks <> if(action = 'vehicle_parked', 1,
                                         ceil(parked_duration_minutes / 10)) THEN 'wrong_blocks'
                WHEN total_cost <> CAST(parked_blocks AS BIGINT) * 10000 THEN 'wrong_cost'
           END AS fault,
           parked_blocks, total_cost
    FROM result_records
    WHERE action IN ('vehicle_parked', 'parking_updated', 'periodic_update', 'vehicle_exiting')
      AND fault IS NOT NULL
"""

TICK_GAPS = f"""
    SELECT seq, site_id, location, license_plate, event_unix,
           event_unix - lag(event_unix) OVER stay AS gap_seconds,
           gap_seconds // 60 - 1 AS missed_ticks
    FROM {sql.RESULTS}
    WHERE op IS NOT NULL AND action <> 'parking_updated'
    WINDOW stay AS (PARTITION BY site_id, location, license_plate ORDER BY event_unix, seq)
    QUALIFY action = 'periodic_update' AND gap_seconds >= 120
        AND lag(action) OVER stay IN ('vehicle_parked', 'periodic_update')
"""
