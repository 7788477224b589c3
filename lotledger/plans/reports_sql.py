"""DuckDB SQL reference implementations of the queries in `reports`.

These statements follow the definitions as directly as possible and only suit small tables.
"""

from lotledger.plans import inputs_sql as sql

REVENUE_ROLLUP = f"""
    WITH placed AS (
        SELECT * REPLACE (coalesce(floor_code, 'unknown') AS floor_code),
               {sql.local_date("exit_unix")} AS exit_date
        FROM {sql.BILLS} LEFT JOIN {sql.SLOTS} USING (site_id, location)
    )
    SELECT CASE grouping(site_id, exit_date, floor_code)
               WHEN 0 THEN 'floor' WHEN 1 THEN 'day' WHEN 3 THEN 'site' ELSE 'all' END AS grain,
           site_id, exit_date, floor_code, count(*) AS bills,
           count(DISTINCT license_plate) FILTER (total_cost > 0) AS paying_plates,
           CAST(sum(parked_blocks) AS BIGINT) AS blocks, CAST(sum(total_cost) AS BIGINT) AS revenue
    FROM placed
    GROUP BY ROLLUP (site_id, exit_date, floor_code)
    HAVING count(*) > 0
"""

BLOCKS_HISTOGRAM = f"""
    SELECT site_id, parked_blocks, count(*) AS bills, CAST(sum(total_cost) AS BIGINT) AS revenue,
           max(share) AS cumulative_share
    FROM (
        SELECT *, cume_dist() OVER (PARTITION BY site_id ORDER BY parked_blocks) AS share
        FROM {sql.BILLS}
    )
    GROUP BY site_id, parked_blocks
"""

TOP_PAYING_PLATES = f"""
    WITH paid AS (
        SELECT site_id, license_plate, count(*) AS bills, CAST(sum(total_cost) AS BIGINT) AS revenue
        FROM {sql.BILLS}
        WHERE license_plate NOT IN ('NOREAD', '')
        GROUP BY site_id, license_plate
    )
    SELECT site_id,
           CAST(row_number() OVER (PARTITION BY site_id ORDER BY revenue DESC, license_plate)
                AS INT) AS plate_rank,
           license_plate, bills, revenue,
           EXISTS (
               FROM known_plates WHERE site_id = paid.site_id AND license_plate = paid.license_plate
           ) AS is_listed
    FROM paid
    QUALIFY plate_rank <= 10
"""

PLATE_STATEMENTS = f"""
    SELECT seq, license_plate, site_id, exit_unix, total_cost, row_number() OVER plate AS bill_no,
           CAST(sum(total_cost) OVER plate AS BIGINT) AS running_total,
           exit_unix - lag(exit_unix) OVER plate AS seconds_since_previous,
           CAST(sum(total_cost) OVER (
               PARTITION BY license_plate ORDER BY exit_unix RANGE 604799 PRECEDING
           ) AS BIGINT) AS week_total
    FROM {sql.BILLS}
    WINDOW plate AS (PARTITION BY license_plate ORDER BY exit_unix, seq)
"""

TARIFF_WHAT_IF = f"""
    SELECT tariff_id, site_id, count(*) AS bills,
           CAST(sum(total_cost) AS BIGINT) AS current_revenue,
           CAST(sum(new_cost) AS BIGINT) AS new_revenue,
           count(*) FILTER (new_cost > total_cost) AS dearer_bills,
           count(*) FILTER (new_cost < total_cost) AS cheaper_bills
    FROM (
        SELECT *, block_price * greatest(
                      min_blocks, (billed_seconds + block_seconds - 1) // block_seconds
                  ) AS new_cost
        FROM {sql.BILLS} JOIN tariffs ON block_seconds >= 1
    )
    GROUP BY tariff_id, site_id
"""

DAILY_OPEN_CHARGES = f"""
    WITH closings AS (
        SELECT *, unnest(generate_series(
                      (start_unix + 25200) // 86400 * 86400 - 25200, {sql.EVENTS_AS_OF}, 86400
                  )) AS midnight
        FROM {sql.SPELLS}
    )
    SELECT site_id, {sql.local_date("midnight - 1")} AS business_date, count(*) AS parked_vehicles,
           CAST(sum({sql.billable_blocks("midnight - start_unix")}) * 10000 AS BIGINT) AS open_charges,
           min(start_unix) AS oldest_start_unix
    FROM closings
    WHERE start_unix < midnight AND (end_unix IS NULL OR end_unix > midnight)
    GROUP BY site_id, midnight
"""

HOURLY_OCCUPANCY = f"""
    WITH spans AS (
        SELECT *, coalesce(end_unix, {sql.EVENTS_AS_OF}) AS until_unix FROM {sql.SPELLS}
    ), pieces AS MATERIALIZED (
        SELECT spell_seq, site_id, hour_unix,
               greatest(start_unix, hour_unix) AS since, least(until_unix, hour_unix + 3600) AS till
        FROM (
            SELECT *, unnest(range(start_unix // 3600 * 3600, until_unix, 3600)) AS hour_unix
            FROM spans
            WHERE until_unix > start_unix
        )
    ), crowded AS (
        SELECT site_id, hour_unix, max(a.till - a.since) AS covered, count(*) AS parked
        FROM pieces AS a JOIN pieces AS b USING (site_id, hour_unix)
        WHERE b.since <= a.since AND a.since < b.till
        GROUP BY site_id, hour_unix, a.spell_seq
    )
    SELECT site_id, hour_unix, CAST(sum(covered) AS BIGINT) AS parked_seconds,
           parked_seconds / 3600 AS average_parked, max(parked) AS peak_parked
    FROM crowded
    GROUP BY site_id, hour_unix
"""

_SINCE = f"(SELECT min({sql.RECEIVED_UNIX}) FROM camera_events)"

SLOT_UTILIZATION = f"""
    WITH spans AS MATERIALIZED (
        SELECT site_id, location, greatest(start_unix, {_SINCE}) AS since,
               greatest(start_unix, {_SINCE}, least(end_unix, {sql.EVENTS_AS_OF})) AS till
        FROM {sql.SPELLS}
    ), edges AS (
        SELECT site_id, location, unnest([since, till]) AS unix, unnest([1, -1]) AS step FROM spans
    ), levels AS (
        SELECT *, sum(step) OVER slot AS parked, lead(unix) OVER slot - unix AS lasts
        FROM edges
        WINDOW slot AS (PARTITION BY site_id, location ORDER BY unix)
    )
    SELECT site_id, location, count(*) FILTER (step = 1) AS spells,
           CAST(coalesce(sum(lasts) FILTER (parked > 0), 0) AS BIGINT) AS busy_seconds,
           busy_seconds / nullif({sql.EVENTS_AS_OF} - {_SINCE}, 0) AS utilization
    FROM {sql.SLOTS} LEFT JOIN levels USING (site_id, location)
    GROUP BY site_id, location
"""
