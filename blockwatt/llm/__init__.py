"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` (long), ``text``, ``lang`` and ``source``. Each operator reads
only the columns it needs. Operators that add columns overwrite any existing columns with the same
names and pass the rest through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
