"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and ``queries`` applies them to a stored dataset.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
