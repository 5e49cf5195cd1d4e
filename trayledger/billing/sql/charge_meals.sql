SELECT * EXCLUDE (rule, place) FROM {ranked_swipes} WHERE rule IS NULL AND (p2 OR place = 1)
