"""Column expressions, and the array arithmetic that runs inside tasks."""

import sys

from pyspark import cloudpickle

# Tasks carry what they use of this package with them, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
