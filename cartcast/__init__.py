"""Purchase-intent analytics on Spark: select user-item pairs to recommend from an e-commerce behaviour log."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that Python workers can run its code without it being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
