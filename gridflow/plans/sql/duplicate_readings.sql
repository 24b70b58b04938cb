SELECT cycle_id, meter_id, count(*) AS row_count, count(DISTINCT seq) AS message_count,
       count(DISTINCT (energy_consumption, voltage, current, status)) AS version_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       last(seq ORDER BY received_at, seq) AS newest_seq,
       last(energy_consumption ORDER BY received_at, seq) AS newest_energy
FROM readings
WHERE cycle_id IS NOT NULL AND meter_id IS NOT NULL
GROUP BY cycle_id, meter_id
HAVING row_count > 1
