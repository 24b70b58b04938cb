WITH loads AS (
    SELECT predicted_cycle_id, f.district,
           predicted_consumption::VARCHAR::DECIMAL(28, 12) AS predicted,
           total_energy_consumption::VARCHAR::DECIMAL(28, 12) AS actual,
           f.total_meters * coalesce(zone_limit, 0.75)
               * coalesce(factor, 1)::VARCHAR::DECIMAL(14, 10) AS room
    FROM forecasts f
    LEFT JOIN zone_limits z ON z.zone_type = f.zone_type
    LEFT JOIN district_registry g ON g.district = f.district
    LEFT JOIN district_rows r ON r.cycle_id = predicted_cycle_id AND r.district = f.district
)
SELECT predicted_cycle_id, district, room::DOUBLE AS capacity,
       100 * predicted / capacity AS predicted_percent,
       CASE WHEN predicted > 0.8 * room THEN 'red' ELSE 'orange' END AS light,
       100 * actual / capacity AS actual_percent, actual >= 0.6 * room AS confirmed
FROM loads
WHERE room > 0 AND predicted >= 0.6 * room
