WITH sole AS (
    SELECT id, min(userid) AS userid FROM {identify_members} GROUP BY id HAVING count(userid) = 1
), own AS (
    SELECT userid, ophone, time, date, device_name, event_point_name,
           count(*) OVER (PARTITION BY userid) AS swipes
    FROM {timed_swipes} JOIN sole USING (id) JOIN members USING (userid)
), pairs AS (
    SELECT a.userid, b.userid AS companion_id, b.ophone AS account,
           count(DISTINCT date) AS days_together,
           count(DISTINCT date) / any_value(a.swipes + b.swipes) AS closeness
    FROM own a JOIN own b USING (date, device_name, event_point_name)
    WHERE coalesce(a.ophone, '') = '' AND b.ophone <> ''
      AND abs(date_diff('second', a.time, b.time)) <= 15
    GROUP BY ALL
)
SELECT * FROM pairs
WHERE days_together >= 3 AND closeness >= 0.01
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY closeness DESC, companion_id) = 1
