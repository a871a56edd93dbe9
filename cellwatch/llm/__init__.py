"""Operators for language-model training data: each takes and returns DataFrames."""
