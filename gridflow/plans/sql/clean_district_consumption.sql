WITH kept AS (
    SELECT * FROM readings
    WHERE NOT invalid
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id, meter_id ORDER BY received_at DESC, seq DESC) = 1
)
SELECT cycle_id, district, count(*) AS total_meters,
       sum(energy_consumption) AS total_energy_consumption, avg(voltage) AS avg_voltage,
       avg(current) AS avg_current, max(sent_at) AS last_event_time
FROM kept LEFT JOIN instants USING (timestamp)
GROUP BY cycle_id, district
