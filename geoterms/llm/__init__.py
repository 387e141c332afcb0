"""Operators that prepare text for training language models: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. ``reports`` applies each operator to a data directory.

Operators read only the columns they reference explicitly, so other columns can have any name.
"""
