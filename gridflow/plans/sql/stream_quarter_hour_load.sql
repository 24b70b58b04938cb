SELECT time_bucket(INTERVAL 15 MINUTES, sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
           AS window_start,
       district, count(*) AS reading_count, sum(energy_consumption) AS total_energy_consumption,
       avg(voltage) AS avg_voltage, count(*) FILTER (status = 'overload') AS overload_count,
       count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count
FROM readings JOIN instants USING (timestamp)
WHERE NOT missing AND abs(epoch_us(received_at) - epoch_us(sent_at)) <= 1800000000
GROUP BY window_start, district
