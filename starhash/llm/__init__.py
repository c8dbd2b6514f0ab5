"""Operators that turn a raw text corpus into training data. No other package depends on them.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Other columns are never read,
regardless of name, and a column added by an operator overwrites any column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
