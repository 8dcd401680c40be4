"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

- A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as
  empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed in full. Task memory scales with the longest text, not with the number of
  rows.
- An operator that adds columns overwrites input columns of the same name and passes all others
  through unchanged, regardless of their names.
- Empty input produces an empty result with the same output schema.
- Intermediate results are materialized to the session's shared storage directory, so they survive
  executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
