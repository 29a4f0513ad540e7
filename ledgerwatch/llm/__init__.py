"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators pass all other columns
through unchanged, but overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
