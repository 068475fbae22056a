"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out); :mod:`stepwise.llm.jobs` applies them to the tables of a data folder.
"""
