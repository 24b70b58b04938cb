SELECT cycle_id, district, count(*) AS registered_meters, count(heard) AS reporting_meters,
       100 * (registered_meters - reporting_meters) / registered_meters AS silent_percent,
       CASE WHEN silent_percent < 1 THEN 'green' WHEN silent_percent <= 5 THEN 'orange'
            ELSE 'red' END AS light
FROM (
    SELECT *, unnest((SELECT list(DISTINCT cycle_id) FROM readings)) AS cycle_id FROM meter_registry
)
LEFT JOIN (SELECT DISTINCT cycle_id, meter_id, 1 AS heard FROM readings) USING (cycle_id, meter_id)
WHERE cycle_id IS NOT NULL
GROUP BY cycle_id, district
