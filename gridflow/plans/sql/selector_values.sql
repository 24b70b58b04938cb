SELECT 'cycle' AS selector, cycle_id::VARCHAR AS choice,
       row_number() OVER (ORDER BY cycle_id) AS position,
       cycle_id = max(cycle_id) OVER () AS is_default
FROM district_rows
GROUP BY cycle_id
UNION ALL
SELECT 'district', district, row_number() OVER (ORDER BY district),
       max(cycle_id) = max(max(cycle_id)) OVER ()
FROM district_rows
GROUP BY district
