"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators read only their documented columns,
so other columns can have any name. Filters preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
