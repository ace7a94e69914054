SELECT layer, table_name, row_count FROM warehouse_full_refresh WHERE table_name <> 'fact_transactions_denorm'
