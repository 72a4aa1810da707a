"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns, and some also use `lang` and `source`.
Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null id. Empty
  input produces an empty result with the usual schema.
- Other columns are ignored regardless of their names. Filters pass them through unchanged.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
