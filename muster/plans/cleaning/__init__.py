"""Clean and validate raw text cells into typed hires, and report on rejected rows."""
