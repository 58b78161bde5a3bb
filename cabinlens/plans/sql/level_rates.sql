-- Rows and satisfaction share per level of each rating and categorical column.
WITH cleaned AS (
    SELECT split,
        CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied,
        [
          {'f': 'wifi_service', 'v': inflight_wifi_service::VARCHAR},
          {'f': 'convenient_time', 'v': departure_arrival_time_convenient::VARCHAR},
          {'f': 'online_booking_ease', 'v': ease_of_online_booking::VARCHAR},
          {'f': 'gate_location', 'v': gate_location::VARCHAR},
          {'f': 'food_drink', 'v': food_and_drink::VARCHAR},
          {'f': 'online_boarding', 'v': online_boarding::VARCHAR},
          {'f': 'seat_comfort', 'v': seat_comfort::VARCHAR},
          {'f': 'inflight_entertainment', 'v': inflight_entertainment::VARCHAR},
          {'f': 'onboard_service', 'v': onboard_service::VARCHAR},
          {'f': 'leg_room', 'v': leg_room_service::VARCHAR},
          {'f': 'baggage_handling', 'v': baggage_handling::VARCHAR},
          {'f': 'checkin_service', 'v': checkin_service::VARCHAR},
          {'f': 'inflight_service', 'v': inflight_service::VARCHAR},
          {'f': 'cleanliness', 'v': cleanliness::VARCHAR},
          {'f': 'gender', 'v': gender},
          {'f': 'is_loyal_customer', 'v': (CASE WHEN customer_type = 'Loyal Customer' THEN 1 ELSE 0 END)::VARCHAR},
          {'f': 'is_personal_travel', 'v': (CASE WHEN type_of_travel = 'Personal Travel' THEN 1 ELSE 0 END)::VARCHAR},
          {'f': 'class', 'v': travel_class}
        ] AS kv
    FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
), long AS (
    SELECT split, satisfied, unnest(kv, recursive := true) FROM cleaned
)
SELECT split, f AS feature, v AS level, satisfied, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split, f, v) AS share
FROM long
WHERE v IS NOT NULL
GROUP BY split, f, v, satisfied
