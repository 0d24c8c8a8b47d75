"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Each operator is a DataFrame transformation, and ``jobs`` applies it to a directory of tables. Documents have a
``doc_id`` and a ``text``; vectors have a ``vec_id`` and an ``embedding``. Words are delimited by ASCII
whitespace. Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
