"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column, and reads no
other columns unless documented. Extra columns can have any name: operators that return a per-document result ignore
them, and operators that return documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
