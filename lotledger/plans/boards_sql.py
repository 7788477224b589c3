"""DuckDB SQL equivalents of the queries in `boards`."""

from lotledger.plans import inputs_sql as sql

_SNAPSHOT = sql.live_snapshot(sql.SLOT_MAP, sql.RESULTS_AS_OF)
_ROW_NO = (
    "CAST(row_number() OVER (PARTITION BY site_id ORDER BY location) AS INT) AS row_no"
)
_COST_LABEL = "format('{:,}', total_cost)"
_DURATION_LABEL = """
    CASE WHEN parked_duration_minutes < 60
         THEN CAST(floor(parked_duration_minutes + 0.5) AS BIGINT) || ' phút'
         ELSE CAST(floor(parked_duration_minutes / 60) AS BIGINT) || 'h '
              || CAST(floor(parked_duration_minutes % 60 + 0.5) AS BIGINT) || ' phút' END
"""
_REGISTRY_COLUMNS = """
    site_id, location, status,
    if(op = 'upsert', parked_duration_minutes, NULL) AS parked_duration_minutes,
    if(op = 'upsert', parked_blocks, NULL) AS parked_blocks,
    if(op = 'upsert', total_cost, NULL) AS total_cost
"""

SLOT_DIMENSION = f"SELECT * FROM {sql.SLOTS}"

SLOT_CHANGES = f"""
    SELECT seq, site_id, location, license_plate, event_unix, action, op, {sql.MEASURES}
    FROM {sql.RESULTS}
    WHERE op IS NOT NULL
"""

SLOT_OCCUPANCY = f"SELECT * FROM {sql.SLOT_MAP}"

SLOT_TENANCIES = f"""
    SELECT first(seq ORDER BY event_unix, seq) AS open_seq, site_id, location, start_unix,
           first(license_plate ORDER BY event_unix, seq) AS first_plate,
           last(license_plate ORDER BY event_unix, seq) AS last_plate,
           max(event_unix) AS last_update_unix,
           last(next_unix ORDER BY event_unix, seq) AS end_unix,
           last(next_op ORDER BY event_unix, seq) AS ended_by
    FROM {sql.HISTORY}
    WHERE op <> 'delete'
    GROUP BY site_id, location, tenancy_no, start_unix
"""

LIVE_SNAPSHOT = f"SELECT * FROM {_SNAPSHOT}"

EXIT_RECEIPTS = f"SELECT * FROM {sql.receipts(sql.HISTORY)}"

VEHICLE_REGISTRY = f"""
    SELECT license_plate, {_REGISTRY_COLUMNS}
    FROM {sql.HISTORY}
    QUALIFY op <> 'delete'
        AND row_number() OVER (PARTITION BY license_plate ORDER BY event_unix DESC, seq DESC) = 1
"""

VEHICLE_REGISTRY_BY_OCCUPANT = f"""
    SELECT license_plate, {_REGISTRY_COLUMNS}, start_unix
    FROM {sql.HISTORY}
    QUALIFY op <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY if(op = 'delete', occupant, license_plate) ORDER BY event_unix DESC, seq DESC
    )
"""

LOT_STATISTICS = sql.lot_statistics(sql.RESULTS, sql.RESULTS_AS_OF)

LOT_STATISTICS_TIMELINE = f"""
    WITH steps AS (
        SELECT *, CAST(op <> 'delete' AS INT) - CAST(occupant IS NOT NULL AS INT) AS taken,
               total_cost - lag(total_cost, 1, 0)
                   OVER (PARTITION BY site_id, location ORDER BY event_unix, seq) AS owed
        FROM {sql.HISTORY}
    )
    SELECT seq, site_id, event_unix,
           CAST(sum(taken) OVER site AS BIGINT) AS occupied_count,
           CAST(sum(owed) OVER site AS BIGINT) AS reported_revenue
    FROM steps
    WINDOW site AS (PARTITION BY site_id ORDER BY event_unix, seq)
"""

_COMBINED_RESULTS = f"""(
    SELECT *, 0 AS load_no FROM {sql.RESULTS} UNION ALL SELECT *, 1 FROM {sql.TOPIC_RESULTS}
)"""

SLOT_MAP_MERGE = f"""
    WITH earlier AS (SELECT site_id, location, true AS was_taken FROM {sql.SLOT_MAP}), later AS (
        SELECT * FROM {sql.slot_history(_COMBINED_RESULTS, order="event_unix, load_no, seq")}
        WHERE next_op IS NULL AND op <> 'delete'
    )
    SELECT site_id, location,
           CASE WHEN was_taken IS NULL THEN 'inserted' WHEN load_no IS NULL THEN 'deleted'
                WHEN load_no = 1 THEN 'updated' ELSE 'unchanged' END AS change_kind,
           license_plate, status, event_unix AS last_update_unix, {sql.MEASURES}
    FROM earlier FULL JOIN later USING (site_id, location)
"""

SLOT_GRID = f"""
    SELECT site_id, location, floor_code, position_no, status IS NOT NULL AS occupied,
           license_plate, left(license_plate, 10) AS short_plate,
           parked_duration_minutes, total_cost,
           coalesce(license_plate || ' - ' || {_DURATION_LABEL} || ' - '
                    || replace({_COST_LABEL}, ',', '.') || ' VNĐ', 'Trống') AS slot_label
    FROM {sql.SLOTS} LEFT JOIN {_SNAPSHOT} USING (site_id, location)
"""

FREE_SLOTS = (
    f"SELECT * FROM {sql.SLOTS} ANTI JOIN {sql.SLOT_MAP} USING (site_id, location)"
)

VEHICLE_TABLE = f"""
    SELECT site_id, {_ROW_NO}, location, license_plate,
           printf('%.1f', parked_duration_minutes) AS minutes_label,
           parked_blocks, {_COST_LABEL} AS cost_label
    FROM {sql.SLOT_MAP}
"""

PARKED_VEHICLE_TABLE = f"""
    SELECT site_id, {_ROW_NO}, location, license_plate, {_DURATION_LABEL} AS duration_label,
           parked_blocks, replace({_COST_LABEL}, ',', '.') AS cost_label
    FROM {_SNAPSHOT}
    WHERE status = 'PARKED'
"""
