"""Warehouse capacity analytics on PySpark, with search and question answering over the results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
