"""Load CSV deliveries and uploads into the store."""
