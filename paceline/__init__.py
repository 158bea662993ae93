"""Ingest, clean and report on the workout logs of many athletes with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with
# their task, and the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
