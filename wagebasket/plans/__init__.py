"""Queries: each reads source tables from a data folder and returns a DataFrame."""
