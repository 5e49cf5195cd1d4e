SELECT id, date_trunc('month', time)::DATE AS period,
       CASE WHEN time IS NULL THEN 'no_time'
            WHEN NOT EXISTS (FROM readers r WHERE r.device_name = l.device_name
                             AND r.event_point_name = l.event_point_name) THEN 'other_door'
            WHEN device_sn IS NULL THEN 'no_serial'
            WHEN id IN (SELECT id FROM {anonymous_swipes}) THEN 'unknown'
            WHEN id NOT IN (SELECT id FROM {swipe_tariffs}) THEN 'no_tariff'
            WHEN charged > 0 THEN 'charged'
            WHEN id IN (SELECT id FROM {rate_swipes}) THEN 'repeat'
            ELSE 'exempt' END AS outcome,
       coalesce(charged, 0) AS charges, coalesce(total, 0)::BIGINT AS amount
FROM (SELECT DISTINCT * FROM swipe_log) l
LEFT JOIN (SELECT id, count(*) AS charged, sum(amount) AS total FROM {charge_meals} GROUP BY id)
    USING (id)
