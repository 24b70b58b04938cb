SELECT cycle_id, CASE WHEN shown IS NULL THEN 'pooled' ELSE 'district' END AS scope,
       shown AS district, count(*) AS meter_count,
       sum(energy_consumption) AS total_energy_consumption
FROM (
    SELECT cycle_id, energy_consumption,
           CASE WHEN count(*) OVER (PARTITION BY cycle_id, district) >= 50
                THEN district END AS shown
    FROM billable
)
GROUP BY cycle_id, shown
HAVING meter_count >= 50
