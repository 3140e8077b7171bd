"""Training-data preparation on Spark: search, filtering, deduplication, mixing and packing of text."""
