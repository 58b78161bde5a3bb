-- 10-minute bins of the cleaned delays from 0 to the first multiple of 10 at or above the
-- maximum (at least 10), last bin closed, with each label's share of the bin.
WITH cleaned AS (
    SELECT split,
        departure_delay_in_minutes AS departure_delay,
        round(coalesce(CASE WHEN isnan(arrival_delay_in_minutes) THEN NULL ELSE arrival_delay_in_minutes END,
                       departure_delay_in_minutes::DOUBLE))::BIGINT AS arrival_delay,
        CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied
    FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
), long AS (
    SELECT split, 'departure_delay' AS feature, departure_delay AS x, satisfied FROM cleaned
    UNION ALL
    SELECT split, 'arrival_delay' AS feature, arrival_delay AS x, satisfied FROM cleaned
), lim AS (
    SELECT split, feature, greatest(ceil(max(x) / 10.0) * 10, 10) AS last_edge
    FROM long WHERE x IS NOT NULL GROUP BY split, feature
), binned AS (
    SELECT l.split, l.feature, (least(floor(l.x / 10.0), lim.last_edge / 10 - 1) * 10)::BIGINT AS bin_start,
           l.satisfied
    FROM long l JOIN lim ON l.split = lim.split AND l.feature = lim.feature
    WHERE l.x IS NOT NULL AND l.x >= 0
)
SELECT split, feature, bin_start, satisfied, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split, feature, bin_start) AS share
FROM binned
GROUP BY split, feature, bin_start, satisfied
