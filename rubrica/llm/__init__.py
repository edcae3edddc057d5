"""Operators that prepare text, pages and embeddings for training language models.

Nothing else in ``rubrica`` imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so the cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
