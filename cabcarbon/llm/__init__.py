"""Operators that prepare text and embeddings for training language models.

Nothing else in the library depends on this package. Its executor-side functions are pickled by
value, so executors need the third-party packages they import, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
