"""Whole jobs: each reads a folder of raw tables, writes its zone tables and
returns its result as a DataFrame."""
