SELECT date_trunc('month', transaction_date)::DATE AS month_start, upper(trim(unit_price_currency, ' ')) AS currency,
       count(*) AS line_count, count(net_amount) AS priced_lines, count(net_amount_sgd) AS converted_lines,
       coalesce(sum(gross_amount) FILTER (net_amount IS NOT NULL), 0) AS gross_total,
       coalesce(sum(discount_amount) FILTER (net_amount IS NOT NULL), 0)::BIGINT AS discount_total,
       coalesce(sum(tax_amount) FILTER (net_amount IS NOT NULL), 0) AS tax_total,
       coalesce(sum(net_amount), 0) AS net_total, coalesce(sum(net_amount_sgd), 0)::BIGINT AS net_sgd
FROM gold_fact_order_items
GROUP BY ALL
