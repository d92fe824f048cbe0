"""Operators that prepare text corpora, web pages and embeddings for training language models.

Each module holds one operator; ``queries`` applies them with production
parameters to the tables of a folder.  Functions that run in Python tasks
travel with the job, so executors need numpy, pyarrow and pandas (and
tokenizers, where ids are encoded) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
