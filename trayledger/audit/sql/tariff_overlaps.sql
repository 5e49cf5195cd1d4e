WITH t AS (SELECT DISTINCT * FROM {load_tariffs}), pairs AS (
    SELECT period, day, dow, device_name, event_point_name,
           a.row_no AS row_no_a, b.row_no AS row_no_b, a.meal AS meal_a, b.meal AS meal_b,
           greatest(a.start, b.start) AS overlap_start, least(a.finish, b.finish) AS overlap_finish
    FROM t a JOIN t b USING (period, day, dow, device_name, event_point_name)
    WHERE a.row_no < b.row_no AND overlap_start <= overlap_finish
)
SELECT p.* EXCLUDE (dow), count(s.id) AS swipes
FROM pairs p LEFT JOIN {load_swipes} s
    ON s.period = p.period AND s.day = p.day AND s.dow = p.dow AND s.device_name = p.device_name
    AND s.event_point_name = p.event_point_name AND s.hm BETWEEN overlap_start AND overlap_finish
GROUP BY ALL
