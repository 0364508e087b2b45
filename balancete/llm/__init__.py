"""Operators that turn a raw text corpus into training data for language models.

Input documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null
text is treated as empty, a null ``doc_id`` is preserved, duplicate rows get identical results,
empty input produces empty output, and extra columns are ignored or passed through regardless of
their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
