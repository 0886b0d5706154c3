"""Spark jobs for a securities back office: feed ingestion, record mapping, search, reference data and event order."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers used in Python tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
