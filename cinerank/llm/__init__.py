"""Operators for preparing training text: tokenizing, packing, deduplicating, filtering.

Each module holds one operator as a DataFrame-in, DataFrame-out function with
its own parameters; ``jobs`` applies them to a folder of tables.  Nothing else
in the library imports this subpackage.
"""
