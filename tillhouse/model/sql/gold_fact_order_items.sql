SELECT * EXCLUDE (inr_rate, raw, version_place) FROM priced_order_rows WHERE version_place = 1
