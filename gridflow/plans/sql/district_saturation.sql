WITH loads AS (
    SELECT *, total_energy_consumption::VARCHAR::DECIMAL(28, 12) AS energy,
           total_meters * coalesce(zone_limit, 0.75)
               * coalesce(factor, 1)::VARCHAR::DECIMAL(14, 10) AS room
    FROM district_rows
    LEFT JOIN zone_limits USING (zone_type)
    LEFT JOIN (SELECT district, factor FROM district_registry) USING (district)
)
SELECT cycle_id, district, room::DOUBLE AS capacity,
       100 * total_energy_consumption / nullif(capacity, 0) AS saturation_percent,
       CASE WHEN saturation_percent IS NULL THEN NULL
            WHEN energy * sign(room) < 0.6 * abs(room) THEN 'green'
            WHEN energy * sign(room) <= 0.8 * abs(room) THEN 'orange'
            ELSE 'red' END AS saturation_light,
       CASE WHEN avg_voltage > 220 THEN 'green' WHEN avg_voltage >= 210 THEN 'orange'
            WHEN avg_voltage < 210 THEN 'red' END AS voltage_light
FROM loads
