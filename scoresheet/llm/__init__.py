"""Prepare text corpora for training language models: filter, deduplicate, score and tokenise.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
