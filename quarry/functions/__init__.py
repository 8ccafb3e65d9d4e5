"""Column expressions: parsing, cleaning, tokenizing and vector arithmetic."""
