"""Spark customer analytics for a restaurant chain, a subscription service and a bank."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
