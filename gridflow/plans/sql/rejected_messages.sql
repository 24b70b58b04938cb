SELECT seq, topic,
       CASE WHEN NOT is_grid AND topic NOT IN ('weather_data', 'rss_industrial_news')
            THEN 'unknown_topic'
            WHEN coalesce(payload, '') = '' THEN 'empty_payload'
            WHEN NOT readable THEN 'not_json_object'
            WHEN topic = 'smart_meter_readings' AND level IS DISTINCT FROM 'meter'
            THEN 'wrong_level'
            WHEN is_grid AND cycle_id IS NULL THEN 'no_cycle' END AS reason,
       payload
FROM (
    SELECT *, topic IN ('smart_meter_readings', 'distributor_aggregations',
                        'district_aggregations') AS is_grid
    FROM decoded
)
WHERE reason IS NOT NULL
