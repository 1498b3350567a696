"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Code that runs in Python
workers is pickled by value with the tasks, so the package does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
