"""Storage layer: versioned tables and the shared scratch directory."""
