"""Operators that turn raw pages and documents into training data for language models.

Operators select only the columns they need, so extra input columns never collide with internal ones. Unless
documented otherwise, null text is treated as empty, null or duplicate IDs are passed through, and empty input
produces an empty result.
"""
