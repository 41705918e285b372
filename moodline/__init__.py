"""Sentiment, audience and chart analytics for streams of short social posts, on Spark."""

import sys

from pyspark import cloudpickle

# Serialize the few NumPy kernels with their tasks so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
