"""Corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and never truncate
the text. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
