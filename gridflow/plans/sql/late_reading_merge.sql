WITH timed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(sent_at) > 900000000) IS TRUE AS late
    FROM readings LEFT JOIN instants USING (timestamp)
    WHERE NOT missing
)
SELECT cycle_id, district, count(*) FILTER (late) AS late_readings, count(*) AS total_meters,
       sum(energy_consumption) AS total_energy_consumption, avg(voltage) AS avg_voltage,
       CASE WHEN total_meters = late_readings THEN NULL
            WHEN 50 * count(*) FILTER (NOT late AND status = 'voltage_drop')
                 > total_meters - late_readings THEN 'voltage_risk'
            WHEN 50 * count(*) FILTER (NOT late AND status = 'overload')
                 > total_meters - late_readings THEN 'overload_risk'
            ELSE 'normal' END AS status_before,
       CASE WHEN 50 * count(*) FILTER (status = 'voltage_drop') > total_meters THEN 'voltage_risk'
            WHEN 50 * count(*) FILTER (status = 'overload') > total_meters THEN 'overload_risk'
            ELSE 'normal' END AS status_after
FROM timed
GROUP BY cycle_id, district
HAVING late_readings > 0
