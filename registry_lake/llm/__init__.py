"""Operators that turn a text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. An operator that
adds columns preserves every input row and column, overwriting only its documented output columns.
Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
