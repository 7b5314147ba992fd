"""Column expressions: amounts, message layouts, delimited lines and tokens."""
