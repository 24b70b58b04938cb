WITH kept AS (
    SELECT district, total_energy_consumption AS energy, hour(sent_at AT TIME ZONE 'UTC') AS hour,
           avg(energy) OVER (PARTITION BY district) AS overall_mean_energy
    FROM district_rows JOIN instants USING (timestamp)
    WHERE energy IS NOT NULL AND sent_at IS NOT NULL
)
SELECT district, ((hour + 24 - hours_in) % 24)::INT AS start_hour, count(*) AS report_count,
       avg(energy) AS window_mean_energy, overall_mean_energy
FROM (SELECT *, unnest([0, 1, 2]) AS hours_in FROM kept)
GROUP BY district, start_hour, overall_mean_energy
HAVING count(DISTINCT hour) = 3
QUALIFY row_number() OVER (
    PARTITION BY district ORDER BY round(window_mean_energy, 10), start_hour) = 1
