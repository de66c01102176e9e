"""Coopscope: Spark jobs that turn fetched cooperative statistics into segments and serving tables."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package only needs to be
# installed on the machine that submits the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
