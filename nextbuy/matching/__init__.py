"""Look-alike matching: feature scaling, nearest-neighbour joins and cohort selection."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
