"""Text corpus preparation for language model training: filtering, deduplication, decontamination and mixing.

Operators take and return DataFrames. Those that evaluate individual rows add result columns to their
input, replacing any existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
