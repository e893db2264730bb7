"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these
rules, with operator-specific details in their docstrings:

- Null text is treated as an empty string. Text is never truncated.
- Rows with the same id and text are one document, and each of them gets that document's result.
  Rows with the same id but different text are different documents.
- Other columns are never read. They pass through, unless the operator adds one of the same name.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
