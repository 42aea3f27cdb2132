"""End-to-end jobs: each takes (spark, root) and returns a DataFrame."""
