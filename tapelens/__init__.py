"""Find and explain anomalies in market quotes with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few Python helpers that run inside tasks with the job. Executors then
# need only PySpark, pandas and Arrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
