"""Text corpus preparation for language-model training: extraction, filtering, deduplication and tokenization.

The operators take DataFrames of documents, with an integer ``doc_id`` and a ``text``, or of web pages. They share
the following conventions, and each documents any additional behaviour:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Ids are passed through without validation: they may be null or duplicated, and every row gets its own result.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
