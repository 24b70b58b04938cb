SELECT 'districts' AS table_name, count(DISTINCT (cycle_id, district)) AS row_count,
       count(*) AS message_count
FROM streamed_readings WHERE NOT missing
UNION ALL
SELECT 'representation', count(DISTINCT (cycle_id, district, zone_type)), count(*)
FROM streamed_readings WHERE NOT missing
UNION ALL
SELECT 'quality', count(DISTINCT cycle_id), count(cycle_id) FROM streamed_readings
UNION ALL
SELECT 'weather', count(*), count(*) FROM broker_messages WHERE topic = 'weather_data'
UNION ALL
SELECT 'news', count(*), count(*) FROM broker_messages WHERE topic = 'rss_industrial_news'
