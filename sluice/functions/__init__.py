"""Column expressions and row-wise DataFrame transforms."""
