-- Each swipe's id with every tariff that it matches.
SELECT id, meal, price, vegetarian, kli, income, p2, youth
FROM {timed_swipes} JOIN {load_tariffs} USING (period, day, dow, device_name, event_point_name)
WHERE hm BETWEEN start AND finish
