"""LLM training data preparation: archives, filtering, deduplication, mixing and tokenization.

The operators take DataFrames with an integer ``doc_id`` and a string ``text``. They read no other
columns unless documented, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
