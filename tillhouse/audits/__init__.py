"""Read-only audits of data quality issues in the feeds and how the warehouse handles them."""
