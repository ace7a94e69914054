-- Every raw order row as a fact row, followed by its rate, raw text and place among its line's versions.
WITH grossed AS (
    SELECT *, quantity * unit_price AS gross_amount,
           ceil(quantity * unit_price * (discount_pct / 100)) AS whole_discount,
           CASE upper(trim(unit_price_currency, ' '))
                WHEN 'INR' THEN 1 WHEN 'AED' THEN 24.18 WHEN 'AUD' THEN 57.55 WHEN 'CAD' THEN 62.93
                WHEN 'GBP' THEN 117.98 WHEN 'SGD' THEN 68.18 WHEN 'USD' THEN 88.29 END::DOUBLE AS inr_rate
    FROM cleaned_order_rows
)
SELECT (year(dt) * 10000 + month(dt) * 100 + day(dt))::INTEGER AS date_id,
       dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id, customer_id,
       item_seq AS seq_no, product_id, channel, coupon_code, (coupon_code IS NOT NULL)::INTEGER AS coupon_flag,
       unit_price_currency, quantity, unit_price, gross_amount, discount_pct AS discount_percent,
       TRY_CAST(whole_discount AS BIGINT) AS discount_amount,
       tax_amount,
       (gross_amount - discount_amount) + tax_amount AS net_amount,
       TRY_CAST(ceil((net_amount * inr_rate) / 68.18::DOUBLE) AS BIGINT) AS net_amount_sgd,
       inr_rate, raw, version_place
FROM grossed
