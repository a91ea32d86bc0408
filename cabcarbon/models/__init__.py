"""Statistical models of trips and their CO2.

Spark aggregates the trips into the inputs each model needs. Any NumPy code that runs inside tasks
is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
