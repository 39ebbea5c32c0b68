"""LLM training data preparation: extract, label, deduplicate, mix and shard text corpora.

There are two kinds of operator. The first returns its input rows with result columns added,
overwriting any input columns with the same names. The second returns a narrow *plan* DataFrame
with one row per input row and ignores columns it does not need. Use
:func:`clicktill.llm.documents.join_documents` to join a plan back to its documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
