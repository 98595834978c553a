"""Operators that turn a raw text corpus into training data for language models.

A corpus is any DataFrame with an integer `doc_id` column and a `text` column. Other columns may have any
name: reports ignore them, and functions that filter or transform a corpus pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
