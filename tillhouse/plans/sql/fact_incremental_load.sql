SELECT * EXCLUDE (inr_rate, raw, version_place), raw.landed_on
FROM priced_order_rows
QUALIFY row_number() OVER (PARTITION BY raw.order_id, raw.item_seq ORDER BY raw.landed_on DESC, version_place) = 1
