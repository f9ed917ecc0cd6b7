"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` holds the entry points that read the tables of a data folder.
"""
