"""Jobs that run the billing rules end to end and write the results to a warehouse."""
