SELECT n.seq, n.district, count(d.seq) AS drop_count, drop_count > 0 AS confirmed,
       min(voltage) AS min_voltage, min(d.received_at) AS first_drop_at
FROM news_bulletins n
LEFT JOIN (SELECT * FROM readings WHERE status = 'voltage_drop') d ON d.district = n.district
 AND d.received_at BETWEEN n.received_at - INTERVAL 15 MINUTES
                       AND n.received_at + INTERVAL 15 MINUTES
WHERE category = 'incident' AND n.district IS NOT NULL
GROUP BY n.seq, n.district
