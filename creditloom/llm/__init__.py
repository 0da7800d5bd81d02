"""Text corpus preparation for LLM training: extraction, scoring, deduplication, privacy, mixing and sharding.

Operators take DataFrames and column names. Unless documented otherwise, an operator returns every
input row once, including duplicates, with all its columns. An existing column with the same name as
an output column is overwritten, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

from creditloom.functions import sqltext

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sqltext)
