SELECT transaction_id, seq_no, transaction_date, unit_price_currency, net_amount, inr_rate,
       TRY_CAST(ceil(net_amount * inr_rate) AS BIGINT) AS net_amount_inr
FROM priced_order_rows
WHERE version_place = 1
