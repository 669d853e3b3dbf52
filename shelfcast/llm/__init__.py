"""Operators that prepare a text corpus for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Null text is treated as empty, and an empty input produces an empty output.
- Every input row gets a result. Rows with the same id and text are duplicates of one document and
  get the same result. Null ids sort last.
- Other columns do not affect the result. When they are passed through, an output column overwrites
  any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
