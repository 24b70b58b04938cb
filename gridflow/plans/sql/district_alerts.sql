WITH totals AS (
    SELECT cycle_id, district, last(zone_type ORDER BY received_at, zone_type) AS zone_type,
           sum(energy_consumption) AS total_energy_consumption, avg(voltage) AS avg_voltage,
           count(*) AS total_meters, count(*) FILTER (status = 'overload') AS overload_count,
           count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count
    FROM readings
    WHERE NOT missing
    GROUP BY cycle_id, district
)
SELECT cycle_id, district,
       CASE WHEN 50 * voltage_drop_count > total_meters THEN 'voltage_risk'
            WHEN 50 * overload_count > total_meters THEN 'overload_risk' END AS alert_type,
       * EXCLUDE (cycle_id, district)
FROM totals
WHERE alert_type IS NOT NULL
