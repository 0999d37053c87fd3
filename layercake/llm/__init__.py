"""Preparing a text corpus for language-model training: duplicates, language, leaks, mixing, shards.

Each module holds one operator with a general interface over DataFrames. `queries` applies
them, with production parameters, to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
