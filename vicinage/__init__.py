"""Nearest-neighbor analytics on Spark DataFrames, with used-vehicle pricing as the example use case."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
