SELECT cycle_id, 'completed' AS status, count(DISTINCT concentrator_id) AS concentrator_count,
       count(*) AS district_aggregation_count,
       (SELECT count(*) FROM distributor_reports d WHERE d.cycle_id = r.cycle_id)
           AS distributor_aggregation_count,
       (SELECT count(*) FROM meter_readings m WHERE m.cycle_id = r.cycle_id)
           AS meter_count_before_delete
FROM district_reports r
WHERE cycle_id IS NOT NULL
  AND cycle_id NOT IN (SELECT cycle_id FROM cycle_ledger WHERE status = 'completed')
GROUP BY cycle_id
HAVING concentrator_count >= (SELECT count(*) FROM district_registry)
