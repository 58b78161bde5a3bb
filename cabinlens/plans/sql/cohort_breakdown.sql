-- Among passengers rating wifi 0: each value's share per feature, rank (largest first,
-- ties by value) and the total share ranked before it.
WITH c AS (
    SELECT split,
        CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied,
        CASE WHEN type_of_travel = 'Personal Travel' THEN 1 ELSE 0 END::BIGINT AS is_personal_travel,
        travel_class AS class,
        CASE WHEN customer_type = 'Loyal Customer' THEN 1 ELSE 0 END::BIGINT AS is_loyal_customer
    FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
    WHERE inflight_wifi_service = 0
), long AS (
    SELECT split, 'satisfied' AS feature, satisfied::VARCHAR AS value FROM c
    UNION ALL SELECT split, 'is_personal_travel' AS feature, is_personal_travel::VARCHAR AS value FROM c
    UNION ALL SELECT split, 'class' AS feature, class AS value FROM c
    UNION ALL SELECT split, 'is_loyal_customer' AS feature, is_loyal_customer::VARCHAR AS value FROM c
), counts AS (
    SELECT split, feature, value, count(*)::BIGINT AS rows
    FROM long WHERE value IS NOT NULL GROUP BY split, feature, value
), shares AS (
    SELECT *, rows / sum(rows) OVER (PARTITION BY split, feature) AS share FROM counts
)
SELECT split, feature, value, rows, share,
    row_number() OVER (PARTITION BY split, feature ORDER BY share DESC, value ASC)::BIGINT AS rank,
    coalesce(sum(share) OVER (PARTITION BY split, feature ORDER BY share DESC, value ASC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS share_before
FROM shares
