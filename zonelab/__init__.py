"""Demand zoning on Apache Spark: from raw trip feeds to dispatch zones, hubs and demand models."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers used by tasks by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
