"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, it ignores all other columns regardless of name, returns one row per input row (including
rows with duplicate or null ids), and returns no rows for empty input. Texts are always processed
in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
