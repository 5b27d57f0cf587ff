"""Column expressions: exact money arithmetic, calendar periods, text and hashes."""
