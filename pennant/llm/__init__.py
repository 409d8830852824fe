"""Training corpus preparation: filtering, scoring, deduplication, mixing, packing and sharding.

Operators take documents with a `text` column and, where needed, an integer `doc_id`. Per-document
operators preserve the input columns and add their own, overwriting any with the same name.
A word is a sequence of characters other than ASCII whitespace. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
