WITH candidates AS (
    FROM {load_tariffs}
    WHERE regexp_full_match(start || '-' || finish || '-', '(([01]\d|2[0-3]):[0-5]\d-)+')
      AND start <= finish
)
SELECT period, id, day, hm, device_name, event_point_name, meal, price,
       date_diff('minute', (CASE WHEN hm < start THEN start ELSE finish END)::TIME,
                 hm::TIME)::INTEGER AS minutes_off
FROM {load_swipes} LEFT JOIN candidates USING (period, day, dow, device_name, event_point_name)
WHERE id IN (SELECT id FROM {swipe_members} WHERE named)
  AND id NOT IN (SELECT id FROM {swipe_tariffs})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(minutes_off), row_no) = 1
