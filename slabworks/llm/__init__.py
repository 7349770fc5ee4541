"""Operators that prepare a text corpus for training language models.

Each operator's docstring lists its required input columns. Other columns pass through unchanged,
unless they share a name with an output column, in which case they are overwritten.
"""
