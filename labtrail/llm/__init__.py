"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Each operator reads only the columns
it names, so extra columns never collide with its internal ones. Nothing else in labtrail depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
