"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. ``queries`` applies them to a data directory's tables.
Nothing else in the library depends on this subpackage.
"""
