SELECT cycle_id, count(*) AS stored_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       max(received_at) AS last_received_at, sum(energy_consumption) AS total_energy_consumption
FROM (SELECT DISTINCT * FROM meter_readings)
GROUP BY cycle_id
