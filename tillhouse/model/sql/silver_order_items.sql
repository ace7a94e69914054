-- All columns but the processing time.
SELECT * EXCLUDE (raw, version_place) FROM cleaned_order_rows WHERE version_place = 1
