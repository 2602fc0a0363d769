"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``
column, and return one row per input row. Null IDs and duplicate rows are allowed.
Reporting operators ignore all other columns, regardless of name. Operators that filter, replicate
or position documents pass the other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only NumPy, PyArrow and xxhash installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
