"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to
the tables of a folder. Nothing outside this subpackage imports it.
"""
