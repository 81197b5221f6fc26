"""Analytical operators, one module per domain; each maps DataFrames to DataFrames."""
