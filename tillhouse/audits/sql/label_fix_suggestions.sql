-- levenshtein counts bytes here, so one edit is spelled out over code points.
WITH labels AS (
    SELECT column_name, label, lower(trim(label, ' ')) AS text, count(*) AS row_count
    FROM (
        SELECT 'products.material' AS column_name, material AS label FROM raw_products
        UNION ALL SELECT 'products.color', color FROM raw_products
        UNION ALL SELECT 'customers.country', country FROM raw_customers
        UNION ALL SELECT 'order_items.channel', channel FROM raw_order_items
    )
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT rare.column_name, rare.label, rare.row_count, common.label AS suggestion, common.row_count AS suggestion_count
FROM labels AS rare
JOIN labels AS common ON common.column_name = rare.column_name AND common.row_count >= 2 * rare.row_count
WHERE abs(length(rare.text) - length(common.text)) <= 1
  AND list_bool_or([
      rare.text[:cut] = common.text[:cut]
      AND list_has_any([rare.text[cut + 1:], rare.text[cut + 2:]], [common.text[cut + 1:], common.text[cut + 2:]])
      FOR cut IN range(length(rare.text) + 1)])
QUALIFY row_number() OVER (PARTITION BY rare.column_name, rare.label ORDER BY common.row_count DESC, common.label) = 1
