"""LLM training data preparation: archives, filters, deduplication, mixing, packing, manifests.

The rest of the library does not depend on this package. It requires `tokenizers` and `xxhash` in
addition to Spark.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
