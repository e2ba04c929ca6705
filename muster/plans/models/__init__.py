"""Statistical estimates and models built from the hiring data."""
