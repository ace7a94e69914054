"""Reports over the gold tables. Each takes a warehouse or extract directory."""
