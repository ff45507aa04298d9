"""Iterative, resampling and machine learning estimators.

Spark aggregates events into subjects or weighted cells. NumPy code that runs in tasks is pickled
by value, so executors need NumPy, pandas and Arrow installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
