"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the report built from it. The
rest of the library does not depend on this package.
"""
