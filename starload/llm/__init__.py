"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames and reads only its documented columns. Other columns are
ignored or passed through, regardless of name. `jobs` runs the operators on a directory of tables.
"""
