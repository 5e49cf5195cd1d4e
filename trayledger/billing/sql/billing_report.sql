SELECT period, name, lastname, '' AS phone, ophone AS account, income, meal, '' AS note, amount,
       date, CASE WHEN pager = '1' THEN 'כן' ELSE '' END AS vegetarian_mark,
       pin || ',' || card_no AS credentials, label AS reader, hm
FROM {charge_meals} LEFT JOIN {reader_labels} USING (device_name, event_point_name)
