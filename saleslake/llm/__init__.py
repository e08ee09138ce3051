"""Operators that prepare a text corpus for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Both are
nullable, duplicate ids and rows are allowed, and additional columns may have any name. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
