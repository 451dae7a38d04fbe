"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
