"""Spark jobs that turn stone-slab listings and their photos into a product catalog."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
