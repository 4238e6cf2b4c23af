"""Column expressions for parsing, cleaning and formatting scalar values."""
