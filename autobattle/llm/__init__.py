"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are shipped with the job, so that executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
