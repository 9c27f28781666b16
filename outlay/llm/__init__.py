"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Per-document
operators add columns to it: each input row produces one output row, other columns pass through,
and an existing column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
