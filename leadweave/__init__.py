"""Lead-to-conversion analytics on Spark, from raw exports to validated, published data marts."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
