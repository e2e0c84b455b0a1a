"""Operators for preparing language-model training data: quality rules, chat formatting,
source mixing, vector search, page text, repeated passages, personal data, URL rules,
near-duplicate removal and sequence packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package reach executors by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
