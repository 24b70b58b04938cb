SELECT seq, run_id, model_name, created_at, r2_score,
       lag(r2_score) OVER (PARTITION BY model_name ORDER BY created_at, seq) AS previous_r2_score,
       100 * (previous_r2_score - r2_score) / nullif(previous_r2_score, 0) AS drop_percent
FROM load_model_runs
WHERE r2_score IS NOT NULL
QUALIFY previous_r2_score > 0 AND round(drop_percent, 10) > 10
