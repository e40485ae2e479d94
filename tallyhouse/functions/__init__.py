"""Column expressions for string parsing, date arithmetic and exact monetary arithmetic."""
