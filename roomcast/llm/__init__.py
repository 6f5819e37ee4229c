"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its README describes each operator.
"""
