"""Text preprocessing for language-model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text``. Unless documented otherwise,
null text is treated as empty, every input row produces one output row even if its id is null or duplicated,
other columns pass through, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
