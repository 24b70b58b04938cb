SELECT run_id, model_name AS best_model_name, mae, rmse, r2_score,
       run_id = max(run_id) OVER () AS is_current
FROM load_model_runs
WHERE rmse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY rmse,
             list_position(['linear_regression', 'random_forest', 'gradient_boosting'], model_name)
                 NULLS LAST,
             seq) = 1
