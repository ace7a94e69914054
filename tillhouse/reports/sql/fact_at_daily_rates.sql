WITH quotes AS (
    SELECT upper(trim(currency, ' ')) AS code, rate_date, first(inr_rate ORDER BY revision DESC NULLS LAST, inr_rate DESC) AS rate
    FROM exchange_rates
    WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND isfinite(inr_rate) AND inr_rate > 0
    GROUP BY code, rate_date
), quoted AS (
    SELECT fact.*, upper(trim(unit_price_currency, ' ')) = 'INR' AND transaction_date IS NOT NULL AS is_base,
           (SELECT max({'day': rate_date, 'rate': rate}) FROM quotes
            WHERE code = upper(trim(unit_price_currency, ' ')) AND rate_date <= transaction_date) AS own,
           (SELECT arg_max(rate, rate_date) FROM quotes WHERE code = 'SGD' AND rate_date <= transaction_date) AS sgd_rate
    FROM gold_fact_order_items AS fact
)
SELECT transaction_id, seq_no, transaction_date, unit_price_currency, net_amount,
       if(is_base, transaction_date, own.day) AS rate_date, if(is_base, 1, own.rate) AS inr_rate, sgd_rate,
       try_cast(ceil((net_amount * inr_rate) / sgd_rate) AS BIGINT) AS daily_rate_sgd, net_amount_sgd AS fixed_rate_sgd
FROM quoted
