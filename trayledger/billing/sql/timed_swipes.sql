-- The distinct meal swipes, with their time and date.
SELECT DISTINCT date_trunc('month', time)::DATE AS period, id, pin, card_no, device_name,
       event_point_name, dayofweek(time)::INTEGER AS dow, day(time)::INTEGER AS day,
       strftime(time, '%H:%M') AS hm, time, time::DATE AS date
FROM swipe_log SEMI JOIN readers USING (device_name, event_point_name)
WHERE time IS NOT NULL AND device_sn IS NOT NULL
