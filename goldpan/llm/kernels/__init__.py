"""Kernels that run on executors over size-limited Arrow batches. Their only goldpan imports are other kernels."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
