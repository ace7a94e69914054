SELECT transaction_id, count(*) AS line_count,
       greatest(max(seq_no), 0) - count(DISTINCT seq_no) FILTER (seq_no > 0) AS missing_lines,
       concat_ws(',',
           CASE WHEN count(DISTINCT customer_id) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT transaction_date) > 1 THEN 'transaction_date' END,
           CASE WHEN count(DISTINCT channel) > 1 THEN 'channel' END,
           CASE WHEN count(DISTINCT upper(trim(unit_price_currency, ' '))) > 1 THEN 'currency' END) AS differing_fields
FROM gold_fact_order_items
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING missing_lines > 0 OR differing_fields <> ''
