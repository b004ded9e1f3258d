"""Operators that prepare text for training language models: cleaning,
de-duplication, decontamination, scoring, tokenising and placement.

Each module holds one operator with its own interface and, at its end, the
job that applies it to a whole input table.
"""
