SELECT t.topic, count(seq) AS stored_messages, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM (VALUES ('smart_meter_readings', false), ('distributor_aggregations', false),
             ('district_aggregations', false), ('weather_data', true),
             ('rss_industrial_news', true)) t(topic, keeps_unreadable)
LEFT JOIN decoded d ON d.topic = t.topic AND (readable OR keeps_unreadable)
GROUP BY t.topic
