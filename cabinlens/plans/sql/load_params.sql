-- The latest saved hyperparameters of each model version.
SELECT model_version, n_estimators, max_depth, learning_rate, num_leaves, min_child_samples, saved_at
FROM stored_params
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY saved_at DESC) = 1
