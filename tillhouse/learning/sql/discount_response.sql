SELECT category_name, count(*) AS line_count,
       CASE WHEN count(DISTINCT discount_percent) > 1 THEN regr_slope(quantity, discount_percent) END AS slope,
       CASE WHEN count(DISTINCT discount_percent) > 1 THEN regr_intercept(quantity, discount_percent) END AS intercept,
       CASE WHEN count(DISTINCT discount_percent) > 1 AND count(DISTINCT quantity) > 1
            THEN corr(quantity, discount_percent) ^ 2 END AS r_squared
FROM transactions_denorm
WHERE quantity > 0 AND discount_percent BETWEEN 0 AND 100
GROUP BY category_name
