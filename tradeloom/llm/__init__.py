"""Corpus operators for training data: filtering, near-copies, mixing, tokens, archives.

Functions of this package are sent to the executors by value, so these need the
third-party libraries it uses but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
