-- A mean is cut off after three decimals, which cannot change how it rounds to two.
SELECT cycle_id, distributor_id, 'distributor' AS level, arg_max(city, seq) AS city,
       arg_max(concentrator_id, seq) AS concentrator_id, arg_max(district, seq) AS district,
       arg_max(zone_type, seq) AS zone_type, arg_max(latitude, seq) AS latitude,
       arg_max(longitude, seq) AS longitude,
       round(sum(energy_consumption::VARCHAR::DECIMAL(28, 12)), 4)::DOUBLE
           AS total_energy_consumption,
       round((trunc(1000 * sum(voltage::VARCHAR::DECIMAL(28, 12)))::HUGEINT // count(voltage))
             * 0.001, 2)::DOUBLE AS avg_voltage,
       round((trunc(1000 * sum(current::VARCHAR::DECIMAL(28, 12)))::HUGEINT // count(current))
             * 0.001, 2)::DOUBLE AS avg_current,
       count(*) AS total_meters, count(*) FILTER (status = 'overload') AS overload_count,
       count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count
FROM readings
WHERE cycle_id IS NOT NULL AND distributor_id IS NOT NULL
GROUP BY cycle_id, distributor_id
