SELECT period, day, hm, card_no, device_name, event_point_name
FROM {swipe_members}
WHERE NOT named
