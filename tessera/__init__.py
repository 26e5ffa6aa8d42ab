"""Spark-native usage metering, listing statistics, matrix, text-similarity and price-model jobs.

Every public function takes and returns DataFrames (or writes tables through Spark writers);
the heavy work is expressed with the DataFrame API so that Catalyst plans it and executors run it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers inside the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
