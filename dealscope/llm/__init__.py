"""Operators for preparing language-model training text at scale.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables under a folder. Nothing outside this subpackage imports it.
"""
