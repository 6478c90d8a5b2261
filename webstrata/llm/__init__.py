"""Turn crawled pages into training text: archive, extract, filter, deduplicate, decontaminate and tokenize.

A *document* is a row with an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicates are allowed.
Operators that return documents preserve all other columns, but overwrite any that share a name with an output column.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
