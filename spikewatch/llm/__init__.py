"""Operators that prepare a corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise: null text is treated as empty; IDs may be null or duplicated, and each row is a separate
document; empty input produces empty output; and extra columns are preserved, except that a result
column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
