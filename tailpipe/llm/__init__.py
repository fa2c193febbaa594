"""Operators for preparing text corpora for language-model training.

They work on tables of documents, pages, embeddings and conversations, and are
independent of the emissions jobs of the rest of the package. Functions that
run on the executors travel there by value, so the executors need only the
libraries that these import, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
