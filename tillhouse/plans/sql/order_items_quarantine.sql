SELECT order_id, item_seq, field[1] AS field_name, field[2] AS raw_value,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN field_name = 'unit_price_currency' THEN 'unknown_currency' ELSE 'unparsable' END AS reason
FROM (
    SELECT raw.order_id, raw.item_seq, unnest([
        ('dt', raw.dt, transaction_date IS NULL),
        ('order_ts', raw.order_ts, transaction_ts IS NULL),
        ('customer_id', raw.customer_id, customer_id IS NULL),
        ('order_id', raw.order_id, transaction_id IS NULL),
        ('item_seq', raw.item_seq, seq_no IS NULL),
        ('product_id', raw.product_id, product_id IS NULL),
        ('quantity', raw.quantity, quantity IS NULL),
        ('unit_price_currency', unit_price_currency, inr_rate IS NULL),
        ('unit_price', raw.unit_price, unit_price IS NULL),
        ('discount_pct', raw.discount_pct, discount_percent IS NULL),
        ('tax_amount', raw.tax_amount, tax_amount IS NULL)
    ]) AS field
    FROM priced_order_rows
    WHERE version_place = 1
)
WHERE field[3]
