SELECT seq, readable, body ->> 'source' AS source, city, district, timestamp,
       body ->> 'title' AS title, body ->> 'description' AS description,
       body ->> 'category' AS category, body ->> 'severity' AS severity,
       body ->> 'language' AS language
FROM decoded
WHERE topic = 'rss_industrial_news'
