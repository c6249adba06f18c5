"""Clean rental listings, encode them as features, and train, tune and evaluate rating models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few NumPy helpers with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
