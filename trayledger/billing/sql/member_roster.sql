SELECT name, lastname, ophone AS account,
       CASE WHEN pager = '1' THEN 'כן' ELSE '' END AS vegetarian_mark,
       CASE WHEN fphone = '2' THEN 'כן' ELSE '' END AS standing_order_mark,
       cardno
FROM members
