SELECT meter_id,
       date_trunc('hour', coalesce(sent_at, received_at) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
           AS hour_start,
       count(*) AS reading_count, sum(energy_consumption) AS energy,
       max(energy_consumption) / 0.25 AS peak_kw,
       sum(energy) OVER (
           PARTITION BY meter_id, (hour_start AT TIME ZONE 'UTC')::DATE ORDER BY hour_start)
           AS day_energy_so_far
FROM billable LEFT JOIN instants USING (timestamp)
GROUP BY meter_id, hour_start
