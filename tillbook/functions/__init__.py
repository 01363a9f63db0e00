"""Column expressions for money, dates, type conversion and report text."""
