"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing.

Operators read only the columns listed in their docstrings and ignore all others, regardless of name. Every row is
treated as a document, including duplicate rows and rows without an id.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
