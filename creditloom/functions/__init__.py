"""Column expressions for text, money and dates. All are native: none runs Python per row."""
