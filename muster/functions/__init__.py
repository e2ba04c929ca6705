"""Column expressions for parsing raw text, using only built-in Spark functions."""
