"""Address conflation and fuzzy geocoding on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
