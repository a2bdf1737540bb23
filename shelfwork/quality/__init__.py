"""Data quality checks that return type violations, key violations and mismatched totals."""
