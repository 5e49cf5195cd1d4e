-- The distinct rated rows before exemptions are applied, each with the first that holds.
SELECT DISTINCT period, id, pin, card_no, device_name, event_point_name, dow, day, hm,
       name, lastname, ophone, fphone, pager, city, meal, price, vegetarian, kli, income, p2, youth,
       CASE WHEN city = '1' AND NOT youth THEN 'youth'
            WHEN city = '2' AND (kli IS NULL OR kli = 0) THEN 'group'
            WHEN fphone = '2' AND (dow = 6 OR dow = 5 AND hm > '15:00') THEN 'standing_order'
            WHEN EXISTS (FROM exempt_people e WHERE e.name = s.name AND e.lastname = s.lastname)
            THEN 'person' END AS rule
FROM {swipe_members} s LEFT JOIN {swipe_tariffs} USING (id)
WHERE named
