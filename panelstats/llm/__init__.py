"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Functions that run in Python workers travel with
their task, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
