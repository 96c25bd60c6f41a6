"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator preserves all input rows and columns and appends its output columns. An
input column with the same name as an output column is overwritten; no other names are reserved. Empty input produces
an empty result with the usual output schema.
"""
