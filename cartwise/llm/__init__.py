"""Operators that prepare text corpora for training language models.

Functions that run in Python workers travel with each job by value, so the
executors need numpy and pyarrow but not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
