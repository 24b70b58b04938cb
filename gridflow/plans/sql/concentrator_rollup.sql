-- A mean is cut off after three decimals, which cannot change how it rounds to two.
WITH children AS (
    SELECT *, avg_voltage::VARCHAR::DECIMAL(18, 8) * total_meters AS volts,
           avg_current::VARCHAR::DECIMAL(18, 8) * total_meters AS amperes
    FROM distributor_reports
    WHERE cycle_id IS NOT NULL AND concentrator_id IS NOT NULL AND distributor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id, concentrator_id, distributor_id
        ORDER BY received_at DESC, seq DESC) = 1
),
totals AS (
    SELECT cycle_id, concentrator_id, first(district ORDER BY distributor_id) AS district,
           first(zone_type ORDER BY distributor_id) AS zone_type,
           coalesce(sum(total_energy_consumption::VARCHAR::DECIMAL(28, 12)), 0) AS energy,
           trunc(1000 * sum(volts))::HUGEINT
               // nullif(sum(total_meters) FILTER (volts IS NOT NULL), 0) AS millivolts,
           trunc(1000 * sum(amperes))::HUGEINT
               // nullif(sum(total_meters) FILTER (amperes IS NOT NULL), 0) AS milliamperes,
           coalesce(sum(total_meters), 0)::BIGINT AS total_meters, count(*) AS total_distributors,
           coalesce(sum(overload_count), 0)::BIGINT AS overload_count,
           coalesce(sum(voltage_drop_count), 0)::BIGINT AS voltage_drop_count
    FROM children
    GROUP BY cycle_id, concentrator_id
),
limited AS (
    SELECT *, total_meters * coalesce(zone_limit, 0.75)
              * coalesce(factor, 1)::VARCHAR::DECIMAL(14, 10) AS exact_capacity
    FROM totals
    LEFT JOIN zone_limits USING (zone_type)
    LEFT JOIN (SELECT district, factor FROM district_registry) USING (district)
)
SELECT cycle_id, concentrator_id, district, zone_type,
       round(energy, 4)::DOUBLE AS total_energy_consumption,
       round(millivolts * 0.001, 2)::DOUBLE AS avg_voltage,
       round(milliamperes * 0.001, 2)::DOUBLE AS avg_current,
       total_meters, total_distributors, overload_count, voltage_drop_count,
       exact_capacity::DOUBLE AS capacity,
       CASE WHEN energy > exact_capacity THEN 'saturation_risk'
            WHEN 50 * overload_count > total_meters THEN 'overload_risk'
            WHEN 50 * voltage_drop_count > total_meters THEN 'voltage_risk'
            ELSE 'normal' END AS district_status
FROM limited
