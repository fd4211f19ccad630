"""Column expressions for costs, stock movements, forecast metrics and trailing statistics."""
