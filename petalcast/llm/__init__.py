"""Preparing text corpora for language-model training: filters, duplicates, mixing and token output.

Each module holds one operator.  An operator takes DataFrames and column names and returns its own
columns beside the document id, so extra input columns never clash with its results.
"""

import sys

from pyspark import cloudpickle

# Ship these modules' functions with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
