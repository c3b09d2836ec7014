"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and states, in its docstrings, what
it does with nulls, empty and very long texts, repeated rows and empty tables.
``jobs`` applies the operators to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in executors' Python workers, which need not have it
# installed: ship their code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
