-- The count can only peak when an hour starts or a visit does, so only those moments are tried.
WITH stays AS (
    SELECT first_time, greatest(last_time, max(s.time) + INTERVAL 30 MINUTES) AS last_time
    FROM {card_visits} v
    LEFT JOIN {timed_swipes} s ON s.card_no = v.card_no AND s.time BETWEEN first_time AND last_time
    GROUP BY v.card_no, first_time, v.last_time
), present AS (
    SELECT first_time, last_time,
           unnest(generate_series(date_trunc('hour', first_time), last_time, INTERVAL 1 HOUR))
               AS hour_start
    FROM stays
), counted AS (
    SELECT hour_start, moment, count(*) AS under_way,
           count(*) FILTER (moment BETWEEN first_time AND last_time) AS cards
    FROM (SELECT DISTINCT hour_start, greatest(first_time, hour_start) AS moment FROM present)
    JOIN present USING (hour_start)
    GROUP BY ALL
)
SELECT hour_start, max(under_way) AS visits, max(cards) AS peak_cards,
       first(moment ORDER BY cards DESC, moment) AS peak_time
FROM counted
GROUP BY hour_start
