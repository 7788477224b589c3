"""DuckDB SQL reference queries for the final output of the streaming jobs in `streams`."""

from lotledger.plans import inputs_sql as sql

_LIVE_EVENTS = sql.drop_late_rows(sql.EVENTS)
_LIVE_LEDGER = sql.ledger(_LIVE_EVENTS)
_LIVE_HISTORY = sql.slot_history(sql.drop_late_rows(sql.TOPIC_RESULTS))
_TOPIC_AS_OF = sql.as_of("event_messages")
_TOPIC_LEDGER = sql.ledger(sql.drop_late_rows(sql.TOPIC_EVENTS))
_TOPIC_CHANGELOG = sql.full_changelog(_TOPIC_LEDGER, _TOPIC_AS_OF)
_BILLED_RESULTS = sql.valid_results(
    f"(SELECT *, NULL AS received_at FROM {_TOPIC_CHANGELOG})"
)
_BILLED_ORDER = "event_unix, event_type = 'timer_event', seq"

BILLING_STREAM_JOB = f"SELECT * FROM {_TOPIC_CHANGELOG}"

BILLING_ARRIVAL_ORDER_STREAM = f"""
    SELECT {sql.CHANGELOG_COLUMNS} FROM {sql.ledger(sql.EVENTS, order="received_at, seq")}
"""

LIVE_VEHICLE_STATE = sql.vehicle_state(_TOPIC_LEDGER)

SETTLED_REVENUE_STREAM = f"""
    SELECT site_id, exit_unix // 3600 * 3600 AS hour_unix, count(*) AS bills,
           CAST(sum(parked_blocks) AS BIGINT) AS blocks, CAST(sum(total_cost) AS BIGINT) AS revenue
    FROM {sql.bills(_LIVE_LEDGER)}
    GROUP BY site_id, hour_unix
"""

OVERSTAY_ALERTS_STREAM = f"""
    SELECT spell_seq, site_id, location, license_plate, start_unix, start_unix + 14400 AS alert_unix
    FROM {sql.spells(_LIVE_LEDGER)}
    WHERE (end_unix IS NULL OR end_unix > alert_unix) AND alert_unix <= {sql.EVENTS_AS_OF}
"""

TRAFFIC_WINDOWS_STREAM = f"""
    SELECT site_id, event_unix // 600 * 600 AS window_unix,
           count(*) FILTER (status_code = 'ENTERING') AS entering,
           count(*) FILTER (status_code = 'PARKED') AS parked,
           count(*) FILTER (status_code = 'MOVING') AS moving,
           count(*) FILTER (status_code = 'EXITING') AS exiting,
           count(*) FILTER (status_code NOT IN {sql.STATUSES}) AS other_status,
           entering - exiting AS net_inflow
    FROM {_LIVE_EVENTS}
    GROUP BY site_id, window_unix
"""

ENTRY_TO_PARK_STREAM = f"""
    WITH kept AS MATERIALIZED {_LIVE_EVENTS}
    SELECT entry.seq, entry.site_id, entry.license_plate, entry.event_unix AS entry_unix,
           park.seq AS park_seq, park.location AS park_location,
           park.event_unix - entry.event_unix AS search_seconds
    FROM (FROM kept WHERE status_code = 'ENTERING') AS entry
    LEFT JOIN (FROM kept WHERE status_code = 'PARKED') AS park
        ON park.site_id = entry.site_id AND park.license_plate = entry.license_plate
       AND park.event_unix BETWEEN entry.event_unix AND entry.event_unix + 600
    QUALIFY row_number() OVER (PARTITION BY entry.seq ORDER BY park.event_unix, park.seq) = 1
"""

FEED_SILENCE_STREAM = f"""
    SELECT site_id, last_heard_unix,
           lead(last_heard_unix) OVER (PARTITION BY site_id ORDER BY last_heard_unix)
               AS resumed_unix,
           coalesce(resumed_unix, {sql.EVENTS_AS_OF}) - last_heard_unix AS silent_seconds
    FROM (SELECT DISTINCT site_id, {sql.RECEIVED_UNIX} AS last_heard_unix FROM camera_events)
    QUALIFY silent_seconds > 1800
"""

EXIT_RECEIPT_STREAM = f"SELECT * FROM {sql.receipts(_LIVE_HISTORY)}"

LIVE_BOARD_JOB = f"""
    SELECT * FROM {sql.live_snapshot(sql.slot_map(_LIVE_HISTORY), sql.as_of("result_messages"))}
"""

REPORTED_BOARD_JOB = f"""
    SELECT site_id, location, floor_code, position_no, status IS NOT NULL AS occupied,
           license_plate, status, {sql.MEASURES}
    FROM {sql.SLOTS}
    LEFT JOIN {sql.slot_map(sql.slot_history(sql.TOPIC_RESULTS))} USING (site_id, location)
"""

EVENTS_TO_BOARD_JOB = sql.lot_statistics(
    _BILLED_RESULTS, _TOPIC_AS_OF, order=_BILLED_ORDER
)

LIVE_BOARD_STATISTICS = f"""
    SELECT timely.* REPLACE (coalesce(processed, 0) AS messages_processed)
    FROM ({sql.lot_statistics(sql.drop_late_rows(sql.TOPIC_RESULTS), sql.as_of("result_messages"))}) timely
    LEFT JOIN (SELECT site_id, count(*) AS processed FROM {sql.TOPIC_RESULTS} GROUP BY site_id)
        USING (site_id)
"""

PARTITION_PROGRESS_JOB = f"""
    WITH emitted AS (
        SELECT seq, count(*) FILTER (action = 'periodic_update') AS ticked,
               sum(total_cost) FILTER (action = 'vehicle_exiting') AS paid
        FROM {_TOPIC_CHANGELOG}
        GROUP BY seq
    )
    SELECT site_id, topic, partition_no, max(offset_no) + 1 AS next_offset,
           count(*) FILTER (delay_seconds IS NULL) AS invalid_messages,
           count(*) FILTER (delay_seconds > 600) AS late_events,
           count(*) FILTER (delay_seconds <= 600 AND ticked IS NULL) AS ignored_events,
           count(ticked) AS applied_events,
           CAST(coalesce(sum(ticked), 0) AS BIGINT) AS ticks,
           CAST(coalesce(sum(paid), 0) AS BIGINT) AS revenue
    FROM event_messages
    LEFT JOIN (SELECT seq, delay_seconds FROM {sql.TOPIC_EVENTS}) USING (seq)
    LEFT JOIN emitted USING (seq)
    GROUP BY site_id, topic, partition_no
"""
