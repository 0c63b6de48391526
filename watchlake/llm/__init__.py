"""Operators that prepare text for training language models.

A documents DataFrame has at least `doc_id` (bigint) and `text`. Operators that return metrics ignore
all other columns; operators that return documents pass them through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
