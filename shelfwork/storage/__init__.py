"""Storage layer: scratch tables, the warehouse and batch-updated tables."""
