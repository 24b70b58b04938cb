WITH first_reports AS (
    SELECT * FROM decoded
    WHERE topic = 'district_aggregations' AND cycle_id IS NOT NULL AND concentrator_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cycle_id, concentrator_id ORDER BY received_at, seq) = 1
),
closings AS (
    SELECT cycle_id, received_at AS completed_at, (received_at, seq) AS closing FROM first_reports
    WHERE cycle_id NOT IN (SELECT cycle_id FROM cycle_ledger WHERE status = 'completed')
    QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY received_at, seq)
        = (SELECT count(*) FROM district_registry)
)
SELECT cycle_id, completed_at,
       count(*) FILTER (in_time) AS total_records, count(*) FILTER (NOT in_time) AS late_records,
       count(DISTINCT meter_id) FILTER (in_time) AS distinct_meters,
       count(DISTINCT district) FILTER (in_time) AS district_count,
       total_records - distinct_meters AS duplicate_count,
       (SELECT count(*) FROM district_registry) - district_count AS missing_districts_count,
       100 * distinct_meters / (SELECT nullif(count(*), 0) FROM meter_registry)
           AS meter_coverage_rate,
       duplicate_count > 0 AS duplicates_alert,
       district_count < (SELECT count(*) FROM district_registry) AS district_coverage_alert
FROM (
    SELECT cycle_id, completed_at, meter_id, district,
           CASE WHEN seq IS NOT NULL THEN (received_at, seq) < closing END AS in_time
    FROM closings LEFT JOIN streamed_readings USING (cycle_id)
)
GROUP BY cycle_id, completed_at
