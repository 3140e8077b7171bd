"""End-to-end jobs: each reads the delivered tables from a folder and returns a DataFrame."""
