WITH loads AS (
    SELECT district, city, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour,
           round(avg(total_energy_consumption), 11) AS energy
    FROM district_rows JOIN instants USING (timestamp)
    WHERE total_energy_consumption IS NOT NULL
    GROUP BY district, city, hour
),
temperatures AS (
    SELECT city, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour,
           round(avg(temperature), 11) AS degrees, max(temperature) >= 30 AS hot
    FROM (SELECT DISTINCT * FROM weather_observations) JOIN instants USING (timestamp)
    WHERE temperature IS NOT NULL
    GROUP BY city, hour
)
SELECT district, count(*) AS point_count,
       CASE WHEN least(count(DISTINCT energy), count(DISTINCT degrees)) > 1
            THEN corr(energy, degrees) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(energy, degrees) END AS kwh_per_degree,
       avg(energy) FILTER (hot) AS hot_mean_energy,
       avg(energy) FILTER (NOT hot) AS other_mean_energy
FROM loads JOIN temperatures USING (city, hour)
GROUP BY district
