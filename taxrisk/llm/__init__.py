"""Operators that prepare a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the tables of a
data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
