"""Implied and realized volatility analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations and ``models`` fitted models.
``sources`` handles storage I/O, ``plans`` and ``streaming`` combine transformations and I/O into batch and
streaming jobs, and ``queries`` runs each of them against a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy routines by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
