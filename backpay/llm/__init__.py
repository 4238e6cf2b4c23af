"""Text corpus preparation for language model training: filtering, deduplication, tokenization, search.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they preserve all input rows and columns and add their output columns, replacing any
existing columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
