SELECT district, meter_id, count(*) AS cycle_count, avg(energy_consumption) AS mean_energy,
       avg(mean_energy) OVER (PARTITION BY district) AS district_mean_energy,
       count(*) OVER (PARTITION BY district) AS peer_count,
       mean_energy / nullif(district_mean_energy, 0) AS ratio,
       (round(ratio, 12) >= 1.3) IS TRUE AS high_consumer
FROM billable
WHERE district IS NOT NULL
GROUP BY district, meter_id
