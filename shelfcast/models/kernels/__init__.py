"""The NumPy arithmetic that runs inside tasks, on one series or one batch of windows at a time.

These modules import nothing else from the package. They are sent to the executors along with the
tasks, so the package does not have to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
