"""Column expressions for parsing, date arithmetic, and product, risk and premium rules."""
