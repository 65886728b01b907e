"""Operators that prepare text and vectors for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame. None
of the rest of the library imports this package.
"""

from readframe.workspace import ship_by_value

ship_by_value(__name__)
