"""Relational building blocks of the reports, each a function from DataFrames to a DataFrame."""
