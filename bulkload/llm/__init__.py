"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them to
the tables ``documents``, ``labels`` and ``conversations`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
