-- Satisfaction share by travel type in and out of business class, and by class in and
-- out of business travel.
WITH c AS (
    SELECT split, travel_class AS class,
        CASE WHEN type_of_travel = 'Personal Travel' THEN 'Personal Travel' ELSE 'Business Travel' END AS travel_type,
        CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied
    FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
), long AS (
    SELECT split, 'class' AS setting, coalesce(class = 'Business', false) AS in_segment,
           travel_type AS level, satisfied FROM c
    UNION ALL
    SELECT split, 'travel_type' AS setting, travel_type = 'Business Travel' AS in_segment,
           class AS level, satisfied FROM c
)
SELECT split, setting, in_segment, level, satisfied, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split, setting, in_segment, level) AS share
FROM long
WHERE level IS NOT NULL
GROUP BY split, setting, in_segment, level, satisfied
