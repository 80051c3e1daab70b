"""Column expressions for parsing, rounding, text normalisation and vector arithmetic."""
