"""Composed jobs: each reads tables from a folder, composes operators and returns a DataFrame."""
