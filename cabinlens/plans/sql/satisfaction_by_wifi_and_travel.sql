-- Satisfaction rate and standard error by recoded wifi rating and travel reason
-- on the training split.
SELECT
    CASE WHEN inflight_wifi_service = 0 THEN 3 ELSE inflight_wifi_service END AS wifi_service,
    CASE WHEN type_of_travel = 'Personal Travel' THEN 1 ELSE 0 END::BIGINT AS is_personal_travel,
    count(*)::BIGINT AS rows,
    avg(CASE WHEN satisfaction = 'satisfied' THEN 1.0 ELSE 0.0 END) AS rate,
    stddev_samp(CASE WHEN satisfaction = 'satisfied' THEN 1.0 ELSE 0.0 END) / sqrt(count(*)) AS std_error
FROM train_raw
GROUP BY 1, 2
