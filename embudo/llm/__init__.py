"""Preparing text corpora for language-model training: language, toxicity,
copies, packing, tokenization, archives and corpus statistics.

Each module holds one operator: functions over DataFrames with their own
parameters, and one query that applies it to the standard tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so a cluster
# needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
