"""Text corpus preparation for language model training: filtering, deduplication, redaction, mixing and packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
