-- Holds for feeds without empty text, which a CSV file turns into null.
SELECT 'brz_brands' AS table_name, 'bronze' AS layer, count(*) AS row_count, NULL::BIGINT AS net_sgd FROM raw_brands
UNION ALL SELECT 'brz_category', 'bronze', count(*), NULL FROM raw_category
UNION ALL SELECT 'brz_products', 'bronze', count(*), NULL FROM raw_products
UNION ALL SELECT 'brz_customers', 'bronze', count(*), NULL FROM raw_customers
UNION ALL SELECT 'brz_calendar', 'bronze', count(*), NULL FROM raw_calendar
UNION ALL SELECT 'brz_order_items', 'bronze', count(*), NULL FROM raw_order_items
UNION ALL SELECT 'slv_brands', 'silver', count(*), NULL FROM silver_brands
UNION ALL SELECT 'slv_category', 'silver', count(*), NULL FROM silver_category
UNION ALL SELECT 'slv_products', 'silver', count(*), NULL FROM silver_products
UNION ALL SELECT 'slv_customers', 'silver', count(*), NULL FROM silver_customers
UNION ALL SELECT 'slv_calendar', 'silver', count(*), NULL FROM silver_calendar
UNION ALL SELECT 'slv_order_items', 'silver', count(*), NULL FROM silver_order_items
UNION ALL SELECT 'gld_dim_products', 'gold', count(*), NULL FROM gold_dim_products
UNION ALL SELECT 'gld_dim_customers', 'gold', count(*), NULL FROM gold_dim_customers
UNION ALL SELECT 'gld_dim_date', 'gold', count(*), NULL FROM gold_dim_date
UNION ALL SELECT 'gld_fact_order_items', 'gold', count(*), coalesce(sum(net_amount_sgd), 0)::BIGINT
          FROM gold_fact_order_items
UNION ALL SELECT 'fact_transactions_denorm', 'gold', count(*), coalesce(sum(net_amount_sgd), 0)::BIGINT
          FROM transactions_denorm
