"""Operators that prepare a text corpus for training a language model.

They take and return DataFrames. A documents table requires ``doc_id`` (an integer) and ``text``.
Spark handles partitioning and shuffling; tasks that use NumPy process batches of bounded size.
Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
