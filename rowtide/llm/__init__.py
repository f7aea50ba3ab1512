"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
landed tables. Nothing else in the library imports this package.
"""
