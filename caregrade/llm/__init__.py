"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its task code is pickled by value with each job,
so executors need the third-party dependencies installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
