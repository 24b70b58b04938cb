WITH negative AS (
    SELECT n.district, n.received_at
    FROM news_bulletins n JOIN bulletins USING (seq)
    WHERE list_has_any(tokens, ['panne', 'coupure', 'surcharge'])
)
SELECT cycle_id, r.district, avg_voltage, count(*) AS negative_items,
       max(n.received_at) AS last_news_at
FROM district_rows r
JOIN negative n ON n.district = r.district
 AND n.received_at > r.received_at - INTERVAL 1 HOUR AND n.received_at <= r.received_at
WHERE avg_voltage < 215
GROUP BY cycle_id, r.district, avg_voltage
