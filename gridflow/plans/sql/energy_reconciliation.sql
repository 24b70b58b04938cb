WITH reports AS (
    SELECT * FROM distributor_reports
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id, distributor_id ORDER BY received_at DESC, seq DESC) = 1
),
metered AS (
    SELECT cycle_id, distributor_id, count(*) AS meters, sum(energy_consumption) AS energy
    FROM billable
    GROUP BY cycle_id, distributor_id
)
SELECT distributor_id, count(*) AS cycles_compared, sum(meters)::BIGINT AS reading_count,
       sum(total_energy_consumption) AS reported_energy, sum(energy) AS metered_energy,
       100 * metered_energy / nullif(reported_energy, 0) AS metered_percent
FROM reports JOIN metered USING (cycle_id, distributor_id)
WHERE total_energy_consumption IS NOT NULL
GROUP BY distributor_id
