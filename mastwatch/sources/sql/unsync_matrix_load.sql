SELECT * EXCLUDE (daily_summation) FROM unsync_matrix
