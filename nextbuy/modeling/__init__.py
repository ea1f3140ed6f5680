"""Fitting, saving, explaining, calibrating and tuning the purchase model."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
