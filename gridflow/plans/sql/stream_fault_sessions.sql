WITH faults AS (
    SELECT *, (received_at < lag(received_at) OVER in_order + INTERVAL 30 MINUTES) IS NOT TRUE
              AS starts_session
    FROM readings
    WHERE distributor_id IS NOT NULL AND status IN ('voltage_drop', 'overload')
    WINDOW in_order AS (PARTITION BY distributor_id ORDER BY received_at)
)
SELECT distributor_id, min(received_at) AS session_start, max(received_at) AS last_fault_at,
       count(*) FILTER (status = 'voltage_drop') AS voltage_drop_count,
       count(*) FILTER (status = 'overload') AS overload_count, min(voltage) AS min_voltage
FROM (
    SELECT *, sum(starts_session::INT) OVER (PARTITION BY distributor_id ORDER BY received_at)
              AS session_number
    FROM faults
)
GROUP BY distributor_id, session_number
