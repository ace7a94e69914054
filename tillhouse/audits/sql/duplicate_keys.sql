SELECT * FROM feed_key_counts WHERE row_count > 1
