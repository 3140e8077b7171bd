"""Operators over DataFrames: delay measures, statistics, checks, graphs, sketches, algebra."""
