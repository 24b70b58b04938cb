WITH runs AS (
    SELECT *, max(cycle_id) OVER (PARTITION BY district) AS last_heard,
           cycle_id - rank() OVER (PARTITION BY district, district_status ORDER BY cycle_id) AS run
    FROM district_rows
)
SELECT district, min(cycle_id) AS first_cycle, max(cycle_id) AS last_cycle,
       district_status AS alert_type, count(*) AS cycle_count, min(avg_voltage) AS min_voltage,
       coalesce(sum(voltage_drop_count), 0)::BIGINT AS voltage_drop_count,
       coalesce(sum(overload_count), 0)::BIGINT AS overload_count,
       last_cycle = last_heard AS ongoing
FROM runs
WHERE district_status <> 'normal'
GROUP BY district, district_status, run, last_heard
