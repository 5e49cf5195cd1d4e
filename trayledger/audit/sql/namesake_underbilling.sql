SELECT period, name, lastname, ophone AS account, count(*) AS missed_charges,
       sum(own_amount)::BIGINT AS missed_amount
FROM (
    SELECT period, day, meal, name, lastname, ophone, arg_min(amount, place) AS own_amount
    FROM {ranked_swipes}
    WHERE rule IS NULL AND NOT p2
    GROUP BY ALL
    HAVING min(place) > 1
)
GROUP BY ALL
