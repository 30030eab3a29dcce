"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to a folder of tables.
Functions of this package are sent to Python workers by value, so executors need
no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
