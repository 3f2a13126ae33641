"""Operators that prepare a text corpus for training a language model.

Documents are the rows of any DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these
conventions:

- A null text has no words and no lines. Texts are never truncated, regardless of length.
- Every input row, including duplicates, produces one output row, and empty input produces empty output.
- Other columns may have any name. A pass-through column with the same name as an output column is overwritten.
- Where order matters, documents are sorted by ``doc_id`` ascending, nulls last. Rows with the same id and text are
  treated as one document and get the same result. Different texts with the same id are ordered by a hash of the text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
