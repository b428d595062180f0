"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and
handle edge cases as follows:

- Null text is treated as an empty string, and null ids sort last.
- A document is identified by its id and text. Rows that match on both get the same result, and
  different texts with the same id are ordered by hash.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Texts are always processed whole, so each text must fit in a task's memory.
- An empty DataFrame produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
