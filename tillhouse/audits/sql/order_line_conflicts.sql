SELECT order_id, item_seq, count(*) AS row_count,
       count(DISTINCT [dt, order_ts, customer_id, product_id, quantity, unit_price_currency, unit_price,
                       discount_pct, tax_amount, channel, coupon_code]) AS version_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [dt]) > 1 THEN 'dt' END,
           CASE WHEN count(DISTINCT [order_ts]) > 1 THEN 'order_ts' END,
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
           CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
           CASE WHEN count(DISTINCT [unit_price_currency]) > 1 THEN 'unit_price_currency' END,
           CASE WHEN count(DISTINCT [unit_price]) > 1 THEN 'unit_price' END,
           CASE WHEN count(DISTINCT [discount_pct]) > 1 THEN 'discount_pct' END,
           CASE WHEN count(DISTINCT [tax_amount]) > 1 THEN 'tax_amount' END,
           CASE WHEN count(DISTINCT [channel]) > 1 THEN 'channel' END,
           CASE WHEN count(DISTINCT [coupon_code]) > 1 THEN 'coupon_code' END) AS differing_fields,
       min(landed_on) AS first_landed, max(landed_on) AS last_landed
FROM raw_order_items
GROUP BY order_id, item_seq
HAVING version_count > 1
