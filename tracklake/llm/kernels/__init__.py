"""NumPy and Arrow kernels that run inside Spark tasks on batches of bounded size.

These modules do not import the rest of the library and are pickled by value with the tasks that use
them, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
