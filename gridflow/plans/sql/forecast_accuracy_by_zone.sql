SELECT coalesce(zone_type, 'unknown') AS zone_type, count(*) AS comparison_count,
       avg(actual_consumption) AS mean_actual, avg(absolute_error) AS mae,
       sqrt(avg(absolute_error ^ 2)) AS rmse,
       CASE WHEN count(DISTINCT actual_consumption) > 1
            THEN 1 - rmse ^ 2 / var_pop(actual_consumption) END AS r2_score,
       CASE WHEN mean_actual > 0 THEN 100 * rmse / mean_actual END AS rmse_percent,
       (rmse_percent < 8) IS TRUE AS meets_rmse_target,
       (r2_score >= 0.85) IS TRUE AS meets_r2_target
FROM comparisons
GROUP BY 1
