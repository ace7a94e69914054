-- The bronze order lines without their lineage.
SELECT nullif(COLUMNS(* EXCLUDE (landed_on)), ''), landed_on FROM raw_order_items
