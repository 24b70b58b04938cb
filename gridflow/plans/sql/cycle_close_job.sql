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
SELECT cycle_id, 'completed' AS status, completed_at,
       count(*) FILTER (in_time AND topic = 'district_aggregations') AS district_aggregation_count,
       count(*) FILTER (in_time AND topic = 'distributor_aggregations')
           AS distributor_aggregation_count,
       count(*) FILTER (in_time AND topic = 'smart_meter_readings') AS meter_count_before_delete,
       count(*) FILTER (NOT in_time AND topic = 'smart_meter_readings') AS late_meter_count,
       true AS raw_meter_deleted
FROM (
    SELECT cycle_id, completed_at, topic, (received_at, seq) <= closing AS in_time
    FROM closings JOIN decoded USING (cycle_id)
)
GROUP BY cycle_id, completed_at
