SELECT * EXCLUDE (rule) FROM {assessed_swipes} WHERE rule IS NULL
