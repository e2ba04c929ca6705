"""Data quality checks for declared key and column constraints."""
