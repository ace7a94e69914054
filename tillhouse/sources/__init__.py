"""Reading and writing: CSV files, lineage, lookups, scratch space and stored tables."""
