"""Column expressions: exact JSON validation, IPv4 numbers, text renderings."""
