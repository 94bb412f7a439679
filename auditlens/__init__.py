"""Security audit-log analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that Python tasks can run without it being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
