WITH priced AS (
    SELECT transaction_id, seq_no, product_id, upper(trim(unit_price_currency, ' ')) AS currency, unit_price
    FROM gold_fact_order_items
    WHERE unit_price > 0
), usual AS (
    SELECT product_id, currency, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS group_lines
    FROM priced
    GROUP BY product_id, currency
)
SELECT *
FROM priced JOIN usual USING (product_id, currency)
WHERE group_lines >= 5 AND (unit_price > 10 * median_price OR unit_price * 10 < median_price)
