"""Corpus preparation for language models: filtering, deduplication, scoring and packing.

Unless documented otherwise, operators take a table of documents with an integer ``doc_id`` and a
``text`` column, treat null text as empty, and treat each row as a separate document, even if it
duplicates another. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise these modules with each task so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
