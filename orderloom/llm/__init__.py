"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. `queries` applies each operator to a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
