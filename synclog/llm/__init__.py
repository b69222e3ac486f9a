"""Text-corpus preparation: deduplication, mixing, scoring, scanning and tokenising of documents.

Every operator takes DataFrames and returns DataFrames; ``synclog.llm.jobs`` applies them
to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; ship them by value so that executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
