"""Preparing text corpora for language-model training: cleaning, deduplication, mixing,
chat formatting, tokenizing and web archives, each as Spark jobs over whole tables."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so the workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
