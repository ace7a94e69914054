WITH everything AS (
    SELECT count(DISTINCT basket) AS baskets, greatest(5, baskets / 10000) AS needed FROM basket_contents
), twos AS (
    SELECT basket, [a.item, b.item] AS items
    FROM basket_contents AS a JOIN basket_contents AS b USING (basket)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= (SELECT needed FROM everything)
), threes AS (
    SELECT basket, list_append(twos.items, item) AS items
    FROM twos JOIN basket_contents USING (basket)
    WHERE item > twos.items[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.items, item) >= (SELECT needed FROM everything)
), fours AS (
    SELECT basket, list_append(threes.items, item) AS items
    FROM threes JOIN basket_contents USING (basket)
    WHERE item > threes.items[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.items, item) >= (SELECT needed FROM everything)
)
SELECT items AS product_ids, len(items)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (SELECT baskets FROM everything) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY items
