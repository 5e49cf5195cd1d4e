WITH respelt AS (
    SELECT l.* REPLACE (r.device_name AS device_name, r.event_point_name AS event_point_name)
    FROM (FROM swipe_log ANTI JOIN readers USING (device_name, event_point_name)) l
    JOIN readers r
        ON replace(lower(r.device_name), ' ', '') = replace(lower(l.device_name), ' ', '')
        AND replace(lower(r.event_point_name), ' ', '')
            = replace(lower(l.event_point_name), ' ', '')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reader_alias) = 1
),
serialled AS (SELECT * REPLACE ('' AS device_sn) FROM swipe_log WHERE device_sn IS NULL),
timed AS (SELECT * REPLACE (estimated_time AS time) FROM {estimate_lost_times}),
mended AS {mended_sheet_rows},
offered AS (
    (WITH swipe_log AS (FROM respelt) SELECT 'misspelt_reader' AS fault, c FROM {charge_meals} c)
    UNION ALL
    (WITH swipe_log AS (FROM serialled) SELECT 'no_serial', c FROM {charge_meals} c)
    UNION ALL
    (WITH swipe_log AS (FROM timed) SELECT 'lost_time', c FROM {charge_meals} c)
    UNION ALL
    (WITH tariff_sheet AS (FROM mended) SELECT 'sheet_mistake', c FROM {charge_meals} c)
),
billed AS {charge_meals}
SELECT c.period AS period, fault, count(*) AS charges, sum(c.amount)::BIGINT AS amount
FROM offered
WHERE NOT EXISTS (FROM billed b WHERE b IS NOT DISTINCT FROM c)
  AND (c.p2 OR NOT EXISTS (
      FROM billed b
      WHERE NOT b.p2 AND b.date = c.date AND b.meal = c.meal
        AND (b.name || ' ' || b.lastname) IS NOT DISTINCT FROM (c.name || ' ' || c.lastname)
  ))
GROUP BY ALL
