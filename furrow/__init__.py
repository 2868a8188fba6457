"""Farm-market data jobs on Spark: ingest, ML-ready datasets, quality reports and price models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few numeric helpers that run inside tasks are serialized with them,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
