"""Prepare a text corpus for language model training.

The operators take DataFrames with the columns ``doc_id`` and ``text``, plus ``lang`` or ``source``
where documented. They all process the full text and treat null text as empty. Other columns are
ignored or passed through; a column with the same name as an output column is overwritten. Empty
input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
