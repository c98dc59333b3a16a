"""Operators from DataFrames to DataFrames: edge statistics, traversals, connected
components, set-similarity joins, ranking, and batch-merged tables."""
