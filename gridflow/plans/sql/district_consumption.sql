SELECT cycle_id, city, district, zone_type, latitude, longitude, concentrator_id,
       sum(energy_consumption) AS total_energy_consumption, avg(voltage) AS avg_voltage,
       avg(current) AS avg_current, count(*) AS total_meters,
       count(*) FILTER (status = 'overload') AS overload_count,
       count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count,
       count(*) FILTER (bad_voltage) AS invalid_voltage_count,
       count(*) FILTER (bad_current) AS invalid_current_count,
       count(*) FILTER (bad_energy) AS invalid_energy_count,
       count(*) FILTER (inconsistent) AS inconsistent_energy_count,
       count(*) FILTER (invalid) AS invalid_record_count,
       100 - 100 * invalid_record_count / total_meters AS quality_score,
       CASE WHEN 50 * voltage_drop_count > total_meters THEN 'voltage_risk'
            WHEN 50 * overload_count > total_meters THEN 'overload_risk'
            ELSE 'normal' END AS district_status,
       max(timestamp) AS last_meter_timestamp
FROM readings
WHERE NOT missing
GROUP BY cycle_id, city, district, zone_type, latitude, longitude, concentrator_id
