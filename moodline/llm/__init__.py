"""Operators that turn a document corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Per-document operators add columns to their input,
overwriting any with the same name; the others document their output columns. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
