"""Text preprocessing for LLM training: filtering, scanning, deduplication and tokenization.

Nothing else in the library depends on this package. A documents table has an integer ``doc_id``
column and a ``text`` column. Unless documented otherwise, null text is treated as empty, ids may be
null or duplicated, each input row produces one output row, and extra columns are ignored regardless
of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
