"""Reports on the stored hires."""
