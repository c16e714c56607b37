"""Whole jobs: each runs operators over a folder of tables and returns a DataFrame."""
