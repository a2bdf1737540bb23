"""Column expressions for text, typed values, CSV fields and ratios."""
