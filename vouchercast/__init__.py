"""Forecast coupon redemption on Spark: from raw campaign logs to features, models and scores."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so its code is serialized with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
