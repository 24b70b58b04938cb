SELECT CASE WHEN grouping(district) = 1 THEN 'total' ELSE 'district' END AS scope, district,
       count(DISTINCT meter_id) AS meter_count,
       count(DISTINCT distributor_id) AS distributor_count,
       count(DISTINCT concentrator_id) AS concentrator_count,
       count(DISTINCT district) AS district_count
FROM readings
WHERE district IS NOT NULL
GROUP BY ROLLUP (district)
