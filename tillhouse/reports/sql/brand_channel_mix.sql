SELECT brand_code, brand_name, count(DISTINCT product_id) AS product_count,
       coalesce(sum(net_amount_sgd) FILTER (channel = 'Website'), 0)::BIGINT AS website_sgd,
       coalesce(sum(net_amount_sgd) FILTER (channel = 'Mobile'), 0)::BIGINT AS mobile_sgd,
       coalesce(sum(net_amount_sgd) FILTER (coalesce(channel, '') NOT IN ('Website', 'Mobile')), 0)::BIGINT
           AS other_sgd,
       website_sgd + mobile_sgd + other_sgd AS net_sgd,
       mobile_sgd / nullif(net_sgd, 0) AS mobile_share
FROM transactions_denorm
GROUP BY brand_code, brand_name
