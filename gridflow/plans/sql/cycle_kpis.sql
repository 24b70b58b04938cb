SELECT cycle_id, coalesce(sum(total_energy_consumption), 0) AS total_energy,
       avg(avg_voltage) AS avg_voltage, coalesce(sum(total_meters), 0)::BIGINT AS total_meters,
       count(*) AS district_count, count(*) FILTER (district_status <> 'normal') AS risk_count,
       coalesce(status, 'unknown') AS cycle_status
FROM district_rows LEFT JOIN cycle_ledger USING (cycle_id)
GROUP BY cycle_id, status
