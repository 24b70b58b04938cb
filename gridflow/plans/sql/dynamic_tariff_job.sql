WITH bands AS (
    SELECT predicted_cycle_id AS cycle_id, f.district,
           predicted_consumption::VARCHAR::DECIMAL(28, 12) AS predicted,
           f.total_meters * coalesce(zone_limit, 0.75)
               * coalesce(factor, 1)::VARCHAR::DECIMAL(14, 10) AS room,
           CASE WHEN room <= 0 THEN NULL WHEN predicted < 0.6 * room THEN 'green'
                WHEN predicted > 0.8 * room THEN 'red'
                WHEN predicted <= 0.8 * room THEN 'orange' END AS light
    FROM forecasts f
    LEFT JOIN zone_limits z ON z.zone_type = f.zone_type
    LEFT JOIN district_registry g ON g.district = f.district
)
SELECT meter_id, coalesce(light, 'standard') AS band, count(*) AS reading_count,
       sum(energy_consumption) AS energy,
       100 * energy / nullif(sum(energy) OVER (PARTITION BY meter_id), 0) AS share_percent
FROM billable LEFT JOIN bands USING (cycle_id, district)
GROUP BY meter_id, band
