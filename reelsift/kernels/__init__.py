"""NumPy kernels that run inside Spark tasks on already partitioned rows.

They implement array operations that have no Spark built-in. The package is pickled by value with each task,
so executors need only NumPy, pandas, PyArrow and protobuf. It must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
