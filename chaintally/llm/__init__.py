"""Operators that turn a text corpus into training data: identify, filter, deduplicate, score, mix and pack."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
