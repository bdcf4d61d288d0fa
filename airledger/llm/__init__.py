"""Preprocessing of text corpora and embeddings for language model training.

Spark handles partitioning, shuffling and sorting; within a task, NumPy processes whole Arrow batches.
Task functions are pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
