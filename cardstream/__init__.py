"""cardstream: a PySpark engine for card-transaction streams.

One set of DataFrame transforms serves batch jobs and Structured Streaming
alike: decoding keyed JSON transaction messages, cleaning and classifying
them, building USD/VND exchange-rate snapshots from fetched XML and HTML
documents, converting amounts through a time-bounded as-of join, and
computing per-user windowed statistics and reports.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (UDFs, grouped-map
# state functions) travel with the job by value, so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
