"""A daily warehouse of real-estate listings, built as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few functions that run in Python workers with their tasks,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
