SELECT seq, topic AS table_name, level, cycle_id, concentrator_id, district,
       CASE WHEN topic = 'smart_meter_readings' THEN energy_consumption
            ELSE TRY_CAST((body -> 'total_energy_consumption')::VARCHAR AS DOUBLE) END AS energy,
       coalesce(sent_at, received_at) AS event_time, sent_at IS NULL AS time_defaulted
FROM decoded LEFT JOIN instants USING (timestamp)
WHERE readable
  AND topic IN ('smart_meter_readings', 'distributor_aggregations', 'district_aggregations')
