"""Prepare text corpora for training language models: filter, deduplicate, mix and encode them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its NumPy code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
