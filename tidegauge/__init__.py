"""Ingestion, cleaning, querying, forecasting and anomaly detection for monitoring metrics on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers by value with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
