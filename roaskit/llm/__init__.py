"""Operators that prepare text corpora for language-model training.

Each module is one operator on DataFrames or columns; ``jobs`` applies them to
whole tables. Nothing else in the library imports this subpackage.
"""
