"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. Task code must therefore not
# reference the rest of the library, even from another method of a class that it uses.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
