SELECT seq, row_number() OVER (ORDER BY created_at DESC, seq DESC) AS position, model_name, mae,
       rmse, r2_score, training_time_seconds, inference_time_seconds, train_rows, test_rows,
       created_at
FROM load_model_runs
