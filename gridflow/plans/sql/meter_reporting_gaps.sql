WITH steps AS (
    SELECT meter_id, cycle_id, max(cycle_id) OVER () AS last_cycle,
           lead(cycle_id) OVER (PARTITION BY meter_id ORDER BY cycle_id) AS next_report
    FROM readings
    WHERE cycle_id IS NOT NULL AND meter_id IS NOT NULL
)
SELECT meter_id, cycle_id + 1 AS first_missing_cycle,
       coalesce(next_report - 1, last_cycle) AS last_missing_cycle,
       last_missing_cycle - cycle_id AS missing_cycles, next_report IS NULL AS still_silent
FROM steps
WHERE missing_cycles > 0
