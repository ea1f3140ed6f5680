"""Text corpus preparation for model training: deduplication, filtering, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need this library's dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
