-- The swipes that match no member with a name.
SELECT * FROM {timed_swipes} WHERE id NOT IN (SELECT id FROM {swipe_members} WHERE named)
