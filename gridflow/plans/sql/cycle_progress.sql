SELECT *, CASE WHEN district_count >= expected_districts THEN 'completed'
               ELSE 'processing' END AS status
FROM (
    SELECT cycle_id, count(DISTINCT district) AS district_count,
           (SELECT count(*) FROM district_registry) AS expected_districts
    FROM readings
    WHERE NOT missing
    GROUP BY cycle_id
)
