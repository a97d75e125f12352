"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; ``queries`` applies them to a folder of
Parquet tables. Nothing else in the library imports this subpackage.
"""
