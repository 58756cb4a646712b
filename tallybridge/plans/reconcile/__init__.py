"""Source-to-target reconciliation: missing, extra and mismatched records, and their causes."""
