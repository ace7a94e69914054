WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS number
    FROM (SELECT customer_id, phone FROM raw_customers UNION ALL SELECT customer_id, phone FROM customer_updates)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.customer_id AS near, other.customer_id AS far
    FROM accounts AS one JOIN accounts AS other USING (number)
    WHERE length(number) >= 7 AND trim(number, '0') <> ''
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS member FROM accounts
    UNION
    SELECT customer_id, far FROM reached JOIN links ON near = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
