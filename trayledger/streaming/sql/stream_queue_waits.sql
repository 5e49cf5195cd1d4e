WITH passages AS (
    SELECT card_no, time, max(id) AS id
    FROM swipe_log ANTI JOIN readers USING (device_name)
    WHERE time IS NOT NULL AND device_name IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT s.*, p.id AS latest, date_diff('second', p.time, s.time) AS gap
    FROM {timed_swipes} s ASOF LEFT JOIN passages p ON s.card_no = p.card_no AND s.time >= p.time
    WHERE s.card_no <> ''
)
SELECT id, time, card_no, device_name, event_point_name,
       CASE WHEN gap <= 1200 THEN latest END AS passage_id,
       CASE WHEN gap <= 1200 THEN gap::INTEGER END AS wait_seconds
FROM paired
