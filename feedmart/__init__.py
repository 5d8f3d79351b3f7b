"""Data lake, warehouse and reports for messaging-channel posts and their images, built on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
