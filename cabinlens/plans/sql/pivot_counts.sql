-- Responses per (online booking ease, wifi rating) cell per split; NULL cells left out.
SELECT split, ease_of_online_booking AS online_booking_ease, inflight_wifi_service AS wifi_service,
       count(*)::BIGINT AS rows
FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
WHERE ease_of_online_booking IS NOT NULL AND inflight_wifi_service IS NOT NULL
GROUP BY 1, 2, 3
