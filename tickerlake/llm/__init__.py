"""Operators that prepare text corpora for training language models.

Their functions travel to the executors by value, so the package needs to be
installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
