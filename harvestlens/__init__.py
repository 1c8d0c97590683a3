"""Crop-yield risk analytics on Spark: from raw harvest statistics to explainable regional warnings."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
