-- Cleaned survey of both splits: renamed columns, exact-match 0/1 flags,
-- arrival delay imputed from departure delay and rounded half away from zero.
WITH raw AS (
    SELECT 'train' AS split, * FROM train_raw
    UNION ALL
    SELECT 'test' AS split, * FROM test_raw
)
SELECT
    split,
    id,
    gender,
    CASE WHEN customer_type = 'Loyal Customer' THEN 1 ELSE 0 END::BIGINT AS is_loyal_customer,
    age,
    CASE WHEN type_of_travel = 'Personal Travel' THEN 1 ELSE 0 END::BIGINT AS is_personal_travel,
    travel_class AS class,
    flight_distance,
    inflight_wifi_service AS wifi_service,
    departure_arrival_time_convenient AS convenient_time,
    ease_of_online_booking AS online_booking_ease,
    gate_location,
    food_and_drink AS food_drink,
    online_boarding,
    seat_comfort,
    inflight_entertainment,
    onboard_service,
    leg_room_service AS leg_room,
    baggage_handling,
    checkin_service,
    inflight_service,
    cleanliness,
    departure_delay_in_minutes AS departure_delay,
    round(coalesce(CASE WHEN isnan(arrival_delay_in_minutes) THEN NULL ELSE arrival_delay_in_minutes END,
                   departure_delay_in_minutes::DOUBLE))::BIGINT AS arrival_delay,
    CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied
FROM raw
