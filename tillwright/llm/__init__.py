"""Operators that prepare a text corpus for training language models.

A document DataFrame has an integer `doc_id` column and a `text` column. Operators named `with_...` add one column,
replacing any existing column of that name, and pass all other columns through regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
