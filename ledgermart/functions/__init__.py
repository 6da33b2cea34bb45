"""Column expressions: cleaning, parsing, calendar and report measures."""
