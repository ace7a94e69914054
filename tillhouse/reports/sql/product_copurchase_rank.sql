WITH RECURSIVE edges AS (
    SELECT product_a AS src, product_b AS dst, order_count AS weight FROM basket_product_pairs
    UNION ALL SELECT product_b, product_a, order_count FROM basket_product_pairs
), nodes AS (
    SELECT src AS product_id, count(*) AS neighbour_count, sum(weight)::BIGINT AS total_weight FROM edges GROUP BY src
), scores AS (
    SELECT 0 AS iteration, product_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, dst, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN nodes USING (product_id) JOIN edges ON src = product_id
    WHERE iteration < 20
    GROUP BY iteration, dst
)
SELECT nodes.*, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
