-- A mean is cut off after three decimals, which cannot change how it rounds to two.
WITH distributors AS (
    SELECT cycle_id, concentrator_id, count(*) AS meters,
           round(sum(energy_consumption::VARCHAR::DECIMAL(28, 12)), 4) AS energy,
           round((trunc(1000 * sum(voltage::VARCHAR::DECIMAL(28, 12)))::HUGEINT // meters)
                 * 0.001, 2) AS volts,
           round((trunc(1000 * sum(current::VARCHAR::DECIMAL(28, 12)))::HUGEINT // meters)
                 * 0.001, 2) AS amperes,
           count(*) FILTER (status = 'overload') AS overloads,
           count(*) FILTER (status = 'voltage_drop') AS drops
    FROM readings
    WHERE COLUMNS(['cycle_id', 'distributor_id', 'concentrator_id', 'energy_consumption',
                   'voltage', 'current']) IS NOT NULL
    GROUP BY cycle_id, concentrator_id, distributor_id
),
entries AS (
    SELECT * FROM district_registry LEFT JOIN zone_limits USING (zone_type)
    QUALIFY district = min(district) OVER (PARTITION BY concentrator_id)
)
SELECT cycle_id, concentrator_id, district, zone_type,
       sum(energy)::DOUBLE AS total_energy_consumption,
       round((trunc(1000 * sum(volts * meters))::HUGEINT // sum(meters)) * 0.001, 2)::DOUBLE
           AS avg_voltage,
       round((trunc(1000 * sum(amperes * meters))::HUGEINT // sum(meters)) * 0.001, 2)::DOUBLE
           AS avg_current,
       sum(meters)::BIGINT AS total_meters, count(*) AS total_distributors,
       sum(overloads)::BIGINT AS overload_count, sum(drops)::BIGINT AS voltage_drop_count,
       CASE WHEN sum(energy) > total_meters * coalesce(zone_limit, 0.75)
                               * coalesce(factor, 1)::VARCHAR::DECIMAL(14, 10)
            THEN 'saturation_risk'
            WHEN 50 * overload_count > total_meters THEN 'overload_risk'
            WHEN 50 * voltage_drop_count > total_meters THEN 'voltage_risk'
            ELSE 'normal' END AS district_status
FROM distributors LEFT JOIN entries USING (concentrator_id)
GROUP BY cycle_id, concentrator_id, district, zone_type, zone_limit, factor
