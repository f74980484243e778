"""Operators that turn a raw text corpus into training data for language models.

Inputs are resolved by column name: `doc_id`, `text`, `lang` and `source` for documents. Other
columns never affect a result, regardless of their names, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies.
# Executor-side code may therefore use this package, but not the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
