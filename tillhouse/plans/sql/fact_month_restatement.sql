SELECT month_start, count(*) AS line_count, count(*) - count(restated) AS unconverted_lines,
       coalesce(sum(restated), 0)::BIGINT AS net_sgd
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start,
           CASE WHEN month_start = DATE '2025-03-01' AND upper(trim(unit_price_currency, ' ')) = 'EUR'
                THEN TRY_CAST(ceil((net_amount * 102.5::DOUBLE) / 68.18::DOUBLE) AS BIGINT)
                ELSE net_amount_sgd END AS restated
    FROM gold_fact_order_items
)
GROUP BY month_start
