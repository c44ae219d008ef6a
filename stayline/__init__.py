"""Stayline: churn prediction and revenue-at-risk reporting for membership businesses, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "2.0.0"

# Pickle by value to ship the few numpy functions that run inside tasks with the job, so
# executors need numpy and pyarrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
