"""Keyed event analytics on Spark: streak alerts, windows, stateful processing and delivery."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
