WITH s AS (FROM {anonymous_swipes} WHERE card_no <> ''), lost AS (
    SELECT card_no, count(*) AS eaten, sum(price) AS total
    FROM (SELECT card_no, date, meal, max(price) AS price
          FROM s JOIN {swipe_tariffs} USING (id) GROUP BY ALL)
    GROUP BY card_no
), used AS (
    SELECT card_no, count(*) AS swipes, min(date) AS first_date, max(date) AS last_date
    FROM s GROUP BY card_no
)
SELECT used.*, coalesce(eaten, 0) AS meals, coalesce(total, 0)::BIGINT AS lost_amount, holder
FROM used LEFT JOIN lost USING (card_no) LEFT JOIN {first_register_entries} USING (card_no)
