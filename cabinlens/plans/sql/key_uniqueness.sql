-- Row count and exact distinct passenger ids per split.
SELECT split, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids,
       count(*) = count(DISTINCT id) AS is_unique
FROM (SELECT 'train' AS split, id FROM train_raw UNION ALL SELECT 'test' AS split, id FROM test_raw)
GROUP BY split
