"""Operators that turn a web-scale corpus into training data for language models.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to a directory of
tables, and ``corpus_pipeline`` at the repository root chains five of them.
"""
