-- Feature table v4: recoded wifi and boarding ratings, business-class flag, and the
-- cabin and service composites (means of the non-NULL recoded ratings).
WITH cleaned AS (
    SELECT
        split, id,
        CASE WHEN customer_type = 'Loyal Customer' THEN 1 ELSE 0 END::BIGINT AS is_loyal_customer,
        CASE WHEN type_of_travel = 'Personal Travel' THEN 1 ELSE 0 END::BIGINT AS is_personal_travel,
        CASE WHEN satisfaction = 'satisfied' THEN 1 ELSE 0 END::BIGINT AS satisfied,
        CASE WHEN online_boarding = 0 THEN 3 ELSE online_boarding END AS online_boarding,
        CASE WHEN inflight_wifi_service = 0 THEN 3 ELSE inflight_wifi_service END AS wifi_service,
        CASE WHEN travel_class = 'Business' THEN 1 ELSE 0 END::BIGINT AS is_business_class,
        CASE WHEN seat_comfort = 0 THEN 3 ELSE seat_comfort END AS seat_comfort,
        CASE WHEN inflight_entertainment = 0 THEN 3 ELSE inflight_entertainment END AS inflight_entertainment,
        CASE WHEN leg_room_service = 0 THEN 3 ELSE leg_room_service END AS leg_room,
        CASE WHEN cleanliness = 0 THEN 3 ELSE cleanliness END AS cleanliness,
        CASE WHEN baggage_handling = 0 THEN 3 ELSE baggage_handling END AS baggage_handling,
        CASE WHEN inflight_service = 0 THEN 3 ELSE inflight_service END AS inflight_service,
        CASE WHEN checkin_service = 0 THEN 3 ELSE checkin_service END AS checkin_service,
        CASE WHEN onboard_service = 0 THEN 3 ELSE onboard_service END AS onboard_service
    FROM (SELECT 'train' AS split, * FROM train_raw UNION ALL SELECT 'test' AS split, * FROM test_raw)
)
SELECT
    split, id, is_loyal_customer, is_personal_travel, satisfied, online_boarding, wifi_service,
    is_business_class,
    (SELECT avg(v) FROM (SELECT unnest([seat_comfort, inflight_entertainment, leg_room, cleanliness]) AS v))
        AS cabin_rating,
    (SELECT avg(v) FROM (SELECT unnest([baggage_handling, inflight_service, checkin_service, onboard_service]) AS v))
        AS service_rating
FROM cleaned
