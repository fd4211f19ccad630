"""Operators that turn a text corpus into training data for language models.

Each operator has its own module, and ``jobs`` applies them to a directory of tables. Nothing else
in the library depends on this package.
"""
