"""LLM training data preparation: scanning, filtering, deduplication and mixing.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text``
columns and follow these conventions:

- Each row is a separate document, even if its ID is null or duplicated. Where order matters,
  IDs are sorted in ascending order with nulls last.
- Other columns pass through, unless an output column with the same name overwrites them.
- An empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
