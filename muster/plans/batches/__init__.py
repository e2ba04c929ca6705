"""Validation and merging of typed hire batches, and the history of overwritten rows."""
