WITH pairs AS (
    SELECT f.district, p.total_energy_consumption AS x, f.total_energy_consumption AS y,
           row_number() OVER (PARTITION BY f.district ORDER BY f.cycle_id DESC)
               <= ceil(count(*) OVER (PARTITION BY f.district) / 4) AS is_test
    FROM features f JOIN features p ON p.district = f.district AND p.cycle_id = f.cycle_id - 1
),
lines AS (
    SELECT district, count(*) AS train_pairs, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM pairs
    WHERE NOT is_test
    GROUP BY district
    HAVING count(DISTINCT x) > 1
)
SELECT district, train_pairs, count(*) AS test_pairs, slope, intercept,
       sqrt(avg((y - greatest(intercept + slope * x, 0)) ^ 2)) AS model_rmse,
       sqrt(avg((y - x) ^ 2)) AS last_value_rmse
FROM pairs JOIN lines USING (district)
WHERE is_test
GROUP BY district, train_pairs, slope, intercept
HAVING train_pairs + test_pairs >= 36
