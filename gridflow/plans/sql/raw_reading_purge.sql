WITH due_cycles AS (
    SELECT cycle_id, true AS listed FROM cycle_ledger
    WHERE status = 'completed'
      AND completed_at + INTERVAL 10 SECONDS <= (SELECT max(received_at) FROM meter_readings)
)
SELECT cycle_id, listed IS TRUE AS due, count(*) AS rows_before,
       count(listed) AS deleted_meter_documents, count(*) - count(listed) AS rows_after
FROM meter_readings LEFT JOIN due_cycles USING (cycle_id)
GROUP BY cycle_id, listed
