"""Preparing text corpora for language-model training, each step one operator over DataFrames.

Operators take a table of documents (``doc_id``, ``text``) or web pages, return one row per document
unless they say otherwise, and treat a null text as empty. Functions named ``*_query`` apply an operator
with its production settings to the tables under a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
