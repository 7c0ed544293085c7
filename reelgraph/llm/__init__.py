"""Preparation of text corpora for training language models.

Executors need numpy and pandas, but not this package: its functions
travel with the tasks that call them (pickled by value).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
