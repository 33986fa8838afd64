"""Operators that prepare text for training language models.

The input is any DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators
that add columns overwrite existing columns of the same name and preserve all others. An empty input
produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle Arrow task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
