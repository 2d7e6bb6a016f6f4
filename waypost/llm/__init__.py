"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` columns, treats
each row as one document and null text as empty, and preserves all other columns. Output columns
replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
