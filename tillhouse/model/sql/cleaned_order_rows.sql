-- Every raw order row next to its cleaned values, and its place among the versions of its line.
WITH parsed AS (
    SELECT raw,
           [TRY_CAST(regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
            FOR text IN [item_seq, quantity]] AS wholes,
           [TRY_CAST(regexp_extract(text, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
            FOR text IN [replace(unit_price, '$', ''), replace(discount_pct, '%', ''),
                         regexp_replace(tax_amount, '[^0-9.-]', '', 'g')]] AS decimals
    FROM raw_order_items AS raw
)
SELECT raw,
       row_number() OVER (
           PARTITION BY raw.order_id, raw.item_seq
           ORDER BY raw.dt, raw.order_ts, raw.customer_id, raw.product_id, raw.quantity, raw.unit_price_currency,
                    raw.unit_price, raw.discount_pct, raw.tax_amount, raw.channel, raw.coupon_code
       ) AS version_place,
       CASE WHEN regexp_full_match(raw.dt, '\d{4}-\d{2}-\d{2}') AND raw.dt NOT LIKE '0000%'
            THEN try_strptime(raw.dt, '%Y-%m-%d')::DATE END AS dt,
       CASE WHEN contains(raw.order_ts, '0000') THEN NULL
            WHEN regexp_full_match(raw.order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(raw.order_ts, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(raw.order_ts, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
            THEN try_strptime(raw.order_ts, '%d-%m-%Y %H:%M') END AS order_ts,
       raw.customer_id, raw.order_id,
       wholes[1] AS item_seq,
       raw.product_id,
       CASE WHEN raw.quantity = 'Two' THEN 2 ELSE wholes[2] END AS quantity,
       raw.unit_price_currency,
       CASE WHEN isfinite(decimals[1]) THEN decimals[1] END AS unit_price,
       CASE WHEN isfinite(decimals[2]) THEN decimals[2] END AS discount_pct,
       CASE WHEN isfinite(decimals[3]) THEN decimals[3] END AS tax_amount,
       CASE raw.channel WHEN 'web' THEN 'Website' WHEN 'app' THEN 'Mobile' ELSE raw.channel END AS channel,
       lower(trim(raw.coupon_code, ' ')) AS coupon_code
FROM parsed
