"""Train, score and monitor random forests that grade laboratory samples, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package does not need to be installed on the
# executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
