"""Spark jobs that resize and label stored images and score the sentiment of short texts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
