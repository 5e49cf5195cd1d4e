-- Assessed rows that have a tariff, with their price and their place among those of their meal.
SELECT *, period + (day - 1) AS date,
       CASE WHEN pager = '1' THEN vegetarian WHEN city = '2' THEN kli ELSE price END AS amount,
       row_number() OVER (
           PARTITION BY rule, p2, period, day, meal, name || ' ' || lastname
           ORDER BY hm, id, ophone, pin, card_no, device_name, event_point_name, dow, name,
                    lastname, fphone, pager, city, price, vegetarian, kli, income, youth
       ) AS place
FROM {assessed_swipes}
WHERE p2 IS NOT NULL
