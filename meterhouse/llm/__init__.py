"""Operators that prepare text for training language models.

Every operator takes a DataFrame and returns all its rows, including duplicates, with result columns
added. An input column with the same name as a result column is replaced; all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
