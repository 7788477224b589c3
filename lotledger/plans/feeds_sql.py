"""DuckDB SQL equivalents of the queries in `feeds`."""

from lotledger.plans import inputs_sql as sql

DECODE_EVENT_MESSAGES = (
    f"SELECT * EXCLUDE (received_at, is_json_object) FROM {sql.DECODED_EVENTS}"
)

VALID_EVENTS = f"""
    SELECT seq, site_id, event_unix, to_timestamp(event_unix) AS event_time,
           license_plate, location, status_code, delay_seconds, delay_seconds > 600 AS is_late
    FROM {sql.EVENTS}
"""

_CLASSIFIED_MESSAGES = f"""(
    SELECT event_messages.*,
           CASE WHEN NOT raw.is_json_object THEN 'malformed'
                WHEN raw.license_plate IS NULL THEN 'null_plate'
                WHEN raw.location IS NULL THEN 'null_location'
                WHEN raw.status_code IS NULL THEN 'null_status'
                WHEN usable.event_unix IS NULL THEN 'no_time'
                WHEN raw.status_code NOT IN {sql.STATUSES} THEN 'unknown_status'
                WHEN usable.delay_seconds > 600 THEN 'late'
                ELSE 'ok' END AS verdict
    FROM event_messages
    JOIN {sql.DECODED_EVENTS} AS raw USING (seq)
    LEFT JOIN {sql.TOPIC_EVENTS} AS usable USING (seq)
)"""

QUARANTINED_MESSAGES = f"SELECT * FROM {_CLASSIFIED_MESSAGES} WHERE verdict <> 'ok'"

EVENT_QUALITY_REPORT = f"""
    SELECT site_id, verdict, count(*) AS messages,
           count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
    FROM {_CLASSIFIED_MESSAGES}
    GROUP BY site_id, verdict
"""

JSONL_EVENT_EXCHANGE = "SELECT * EXCLUDE (received_at) FROM camera_events"

EVENT_ARCHIVE_MERGE = f"""
    SELECT site_id, license_plate, location, status_code, event_unix,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           if(min(origin) = max(origin), min(origin), 'both') AS origin
    FROM (
        SELECT *, 'archive' AS origin FROM {sql.EVENTS}
        UNION ALL
        SELECT *, 'topic' FROM {sql.TOPIC_EVENTS}
    )
    GROUP BY site_id, license_plate, location, status_code, event_unix
"""

DECODE_RESULT_MESSAGES = f"SELECT * EXCLUDE (received_at) FROM {sql.DECODED_RESULTS}"

RESULT_TIMES = f"""
    SELECT seq, text_unix, CASE WHEN text_unix IS NOT NULL THEN shown END AS wall_clock, event_unix,
           CASE WHEN {sql.valid_epoch_or_null("timestamp_unix")} IS NOT NULL THEN 'epoch'
                WHEN {sql.valid_epoch_or_null("text_unix")} IS NOT NULL THEN 'text'
                ELSE 'arrival' END AS time_source
    FROM {sql.timed_results("result_records")}
"""


def _normalize_text(name: str) -> str:
    return f"if({name} NOT IN ('None', 'nan', 'NaN'), {name}, '') AS {name}"


NORMALIZE_RESULTS = f"""
    SELECT seq, site_id, to_timestamp(text_unix) AS result_time,
           coalesce(timestamp_unix, 0) AS timestamp_unix,
           {_normalize_text("license_plate")}, {_normalize_text("location")}, {_normalize_text("status")}, {_normalize_text("action")},
           if(NOT isnan(parked_duration_minutes), parked_duration_minutes, 0)
               AS parked_duration_minutes,
           coalesce(parked_blocks, 0) AS parked_blocks, coalesce(total_cost, 0) AS total_cost,
           {_normalize_text("event_type")}
    FROM {sql.timed_results("result_records")}
"""

TOPIC_OFFSETS_REPORT = f"""
    SELECT site_id, topic, partition_no, min(offset_no) AS first_offset,
           max(offset_no) + 1 AS high_water_mark, count(*) AS messages,
           count(*) - count(body) AS unparsable, max(received_at) AS last_received_at
    FROM {sql.with_json_body(sql.MESSAGES)}
    GROUP BY site_id, topic, partition_no
"""

TOPIC_FIRST_MESSAGES = f"""
    SELECT site_id, topic,
           CAST(row_number() OVER (
               PARTITION BY site_id, topic ORDER BY offset_no, partition_no, seq
           ) AS INT) AS message_rank,
           partition_no, offset_no, payload, body IS NOT NULL AS is_json_object
    FROM {sql.with_json_body("result_messages")}
    QUALIFY message_rank <= 10
"""

OFFSET_GAPS = f"""
    SELECT site_id, topic, partition_no, offset_no + 1 AS first_missing,
           next_no - 1 AS last_missing, next_no - offset_no - 1 AS missing_count
    FROM (
        SELECT *, lead(offset_no)
                      OVER (PARTITION BY site_id, topic, partition_no ORDER BY offset_no) AS next_no
        FROM {sql.MESSAGES}
    )
    WHERE next_no > offset_no + 1
"""

_COMMITTED_OFFSETS = """(
    SELECT group_name, site_id, topic, partition_no,
           last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM consumer_commits
    GROUP BY group_name, site_id, topic, partition_no
)"""

CONSUMER_LAG = f"""
    SELECT group_name, site_id, topic, partition_no, next_offset,
           max(offset_no) + 1 AS high_water_mark,
           if(high_water_mark < next_offset, 0, high_water_mark - next_offset) AS offset_lag,
           count(*) FILTER (offset_no >= next_offset) AS unread_messages,
           min(received_at) FILTER (offset_no >= next_offset) AS oldest_unread_at
    FROM {_COMMITTED_OFFSETS} LEFT JOIN {sql.MESSAGES} USING (site_id, topic, partition_no)
    GROUP BY group_name, site_id, topic, partition_no, next_offset
"""

RESUME_FROM_COMMITS = f"""
    WITH retained AS (
        SELECT *, min(offset_no) OVER (PARTITION BY site_id, topic, partition_no) AS first_offset
        FROM result_messages
    ), offered AS (
        SELECT *, unnest(['board-web', 'board-desk', 'board-kiosk']) AS group_name FROM retained
    )
    SELECT group_name, seq, site_id, topic, partition_no, offset_no, payload
    FROM offered LEFT JOIN {_COMMITTED_OFFSETS} USING (group_name, site_id, topic, partition_no)
    WHERE if(next_offset >= first_offset, offset_no >= next_offset, group_name = 'board-web')
"""
