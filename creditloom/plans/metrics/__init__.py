"""Core metrics: volumes, amounts, conversion, the loan book and their trends over time."""
