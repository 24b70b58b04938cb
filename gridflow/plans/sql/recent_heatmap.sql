WITH taken AS (
    SELECT district, strftime(received_at AT TIME ZONE 'UTC', '%H:%M') AS time_label,
           total_energy_consumption AS energy
    FROM district_rows
    ORDER BY received_at DESC, seq DESC
    LIMIT 100
),
cells AS (
    SELECT DISTINCT district, unnest((SELECT list(time_label) FROM taken)) AS time_label FROM taken
)
SELECT district, time_label, coalesce(sum(energy), 0) AS total_energy_consumption
FROM cells LEFT JOIN taken USING (district, time_label)
GROUP BY district, time_label
