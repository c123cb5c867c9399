"""Column expressions for value parsing, date arithmetic and outcome labeling."""
