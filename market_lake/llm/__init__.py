"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns pass through
regardless of name, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
