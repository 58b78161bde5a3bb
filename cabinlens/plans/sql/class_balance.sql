-- Satisfied and other passengers per split, with shares of the split.
WITH labels AS (
    SELECT 'train' AS split, CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied FROM train_raw
    UNION ALL
    SELECT 'test' AS split, CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied FROM test_raw
)
SELECT split, satisfied, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM labels
GROUP BY split, satisfied
