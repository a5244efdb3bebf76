"""Column expressions: exact money arithmetic, string parsing, date labels and growth formulas."""
