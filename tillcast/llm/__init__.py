"""Prepare text for language model training: filtering, deduplication, tokenization and sharding.

A *documents* table has an integer ``doc_id`` and a string ``text``. Operators that add columns preserve
the other input columns and overwrite any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so it ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
