"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Each operator reads only the specified columns, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
