"""Reusable DataFrame operators: quality checks, relational building blocks,
approximate aggregates, merges and graph grouping."""
