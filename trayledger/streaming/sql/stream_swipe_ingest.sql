SELECT * FROM {load_swipes}
