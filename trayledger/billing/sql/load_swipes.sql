SELECT * EXCLUDE (time, date) FROM {timed_swipes}
