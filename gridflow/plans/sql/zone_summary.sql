SELECT *, 100 * total_energy_consumption
          / nullif(sum(total_energy_consumption) OVER (PARTITION BY cycle_id), 0)
          AS energy_share_percent
FROM (
    SELECT cycle_id, zone_type,
           coalesce(sum(total_energy_consumption), 0) AS total_energy_consumption,
           avg(avg_voltage) AS avg_voltage, coalesce(sum(total_meters), 0)::BIGINT AS total_meters,
           count(*) AS district_count
    FROM district_rows
    WHERE zone_type IS NOT NULL
    GROUP BY cycle_id, zone_type
)
