"""Column expressions for exact money arithmetic, trade sides, timestamps and strict string parsing."""
