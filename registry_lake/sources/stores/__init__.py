"""Object store access from within Spark tasks.

Spark's built-in ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``,
and treats keys as globs, so it cannot list a bucket accurately.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
