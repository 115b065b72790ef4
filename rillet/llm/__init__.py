"""Preparation of training text: deduplication, filtering, labelling, formatting and packing.

Every operator takes and returns DataFrames and selects only the columns it is told
to read, so further columns of the input never clash with its own.
"""
