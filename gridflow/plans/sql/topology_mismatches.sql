WITH issues AS (
    SELECT r.meter_id, cycle_id, unnest([
               CASE WHEN g.meter_id IS NULL THEN 'unregistered' END,
               CASE WHEN r.distributor_id <> g.distributor_id THEN 'wrong_distributor' END,
               CASE WHEN r.concentrator_id <> g.concentrator_id THEN 'wrong_concentrator' END,
               CASE WHEN r.district <> g.district THEN 'wrong_district' END]) AS issue
    FROM readings r LEFT JOIN meter_registry g ON g.meter_id = r.meter_id
    WHERE r.meter_id IS NOT NULL
)
SELECT meter_id, issue, count(*) AS reading_count, min(cycle_id) AS first_cycle,
       max(cycle_id) AS last_cycle
FROM issues
WHERE issue IS NOT NULL
GROUP BY meter_id, issue
UNION ALL
SELECT meter_id, 'never_reported', 0, NULL, NULL
FROM meter_registry ANTI JOIN readings USING (meter_id)
