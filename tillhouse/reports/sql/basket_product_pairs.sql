WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_contents)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS order_count, a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT basket) FROM counted) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 3
