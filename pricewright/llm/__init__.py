"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing.

Every operator takes a DataFrame and returns its rows with result columns added. Input columns are preserved,
unless they share a name with a result column, in which case they are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
