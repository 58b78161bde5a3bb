-- Joint 25-minute bins of the raw delays on [0, 1000] per split; 1000 joins the last bin.
SELECT split,
       (least(floor(departure_delay_in_minutes / 25.0), 39) * 25)::DOUBLE AS dep_bin_start,
       (least(floor(arrival_delay_in_minutes / 25.0), 39) * 25)::DOUBLE AS arr_bin_start,
       count(*)::BIGINT AS pairs
FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
WHERE departure_delay_in_minutes BETWEEN 0 AND 1000
  AND arrival_delay_in_minutes BETWEEN 0 AND 1000
  AND NOT isnan(arrival_delay_in_minutes)
GROUP BY 1, 2, 3
