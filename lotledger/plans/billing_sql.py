"""DuckDB reference SQL for the queries in `billing`."""

from lotledger.plans import inputs_sql as sql

BILLING_CHANGELOG = f"SELECT {sql.CHANGELOG_COLUMNS} FROM {sql.LEDGER}"

EXIT_BILLS = f"SELECT * FROM {sql.BILLS}"

PARKED_SPELLS = f"SELECT * FROM {sql.SPELLS}"

FULL_CHANGELOG = f"SELECT * FROM {sql.full_changelog(sql.LEDGER, sql.EVENTS_AS_OF)}"

PERIODIC_UPDATES = f"{FULL_CHANGELOG} WHERE event_type = 'timer_event'"

VEHICLE_STATE = sql.vehicle_state(sql.LEDGER)


def _visits(entries: str) -> str:
    return f"""
        SELECT first(seq ORDER BY event_unix, seq) AS visit_seq, license_plate,
               first(site_id ORDER BY event_unix, seq) AS site_id,
               first(location ORDER BY event_unix, seq) AS location,
               min(event_unix) AS start_unix,
               count(*) FILTER (action = 'vehicle_parked') AS spells,
               max(event_unix) FILTER (action = 'vehicle_parked') AS parked_unix,
               max(event_unix) FILTER (action = 'vehicle_exiting') AS exit_unix,
               max(parked_blocks) FILTER (action = 'vehicle_exiting') AS parked_blocks,
               max(total_cost) FILTER (action = 'vehicle_exiting') AS total_cost
        FROM {entries}
        GROUP BY license_plate, visit_no
    """


VISITS = _visits(sql.LEDGER)

LATEST_EVENT_PER_BATCH = f"""
    SELECT seq, site_id, event_unix, license_plate, location, status_code, batch_no,
           count(*) OVER (PARTITION BY license_plate, batch_no) - 1 AS superseded
    FROM (SELECT *, {sql.RECEIVED_UNIX} // 60 AS batch_no FROM {sql.EVENTS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY license_plate, batch_no ORDER BY event_unix DESC, received_at DESC, seq DESC
    )
"""

BILLING_LATEST_ONLY = f"""
    SELECT {sql.CHANGELOG_COLUMNS}, batch_no
    FROM {sql.ledger(f"({LATEST_EVENT_PER_BATCH})", order="batch_no")}
"""

BILLING_REPLAY_JOB = f"""
    SELECT {sql.CHANGELOG_COLUMNS}, {sql.local_date("event_unix")} AS result_date
    FROM {sql.ledger(sql.TOPIC_EVENTS)}
"""

_EARLIER_EVENTS = f"""(
    SELECT * FROM {sql.EVENTS}
    WHERE {sql.local_date(sql.RECEIVED_UNIX)} < {sql.local_date(sql.EVENTS_AS_OF)}
)"""

VISITS_DAILY_MERGE = f"""
    WITH earlier AS MATERIALIZED ({_visits(sql.ledger(_EARLIER_EVENTS))}),
         later AS MATERIALIZED ({VISITS})
    SELECT visit_seq,
           CASE WHEN visit_seq NOT IN (SELECT visit_seq FROM earlier) THEN 'inserted'
                WHEN visit_seq IN (SELECT visit_seq FROM (FROM later EXCEPT FROM earlier))
                THEN 'updated' ELSE 'unchanged' END AS change_kind,
           * EXCLUDE (visit_seq)
    FROM later
    UNION ALL
    SELECT visit_seq, 'deleted', * EXCLUDE (visit_seq)
    FROM earlier
    WHERE visit_seq NOT IN (SELECT visit_seq FROM later)
"""
