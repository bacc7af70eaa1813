"""Small NumPy routines that tasks run on bounded Arrow batches. They import nothing else from this package."""

import sys

from pyspark import cloudpickle

# The routines travel with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
