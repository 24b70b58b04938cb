WITH numbered AS (
    SELECT *, row_number() OVER (
               ORDER BY received_at, zone_type, city NULLS FIRST, latitude NULLS FIRST,
                        longitude NULLS FIRST, concentrator_id) AS turn
    FROM streamed_readings
    WHERE NOT missing
)
SELECT cycle_id, district, last(city ORDER BY turn) AS city,
       last(zone_type ORDER BY turn) AS zone_type, last(latitude ORDER BY turn) AS latitude,
       last(longitude ORDER BY turn) AS longitude,
       last(concentrator_id ORDER BY turn) AS concentrator_id,
       sum(energy_consumption) AS total_energy_consumption, avg(voltage) AS avg_voltage,
       avg(current) AS avg_current, count(*) AS total_meters,
       count(*) FILTER (status = 'overload') AS overload_count,
       count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count,
       count(*) FILTER (invalid) AS invalid_record_count,
       100 - 100 * invalid_record_count / total_meters AS quality_score,
       CASE WHEN 50 * voltage_drop_count > total_meters THEN 'voltage_risk'
            WHEN 50 * overload_count > total_meters THEN 'overload_risk'
            ELSE 'normal' END AS district_status,
       max(timestamp) AS last_meter_timestamp
FROM numbered
GROUP BY cycle_id, district
