"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Both may contain
duplicates or nulls. Other columns pass through unless replaced by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
