"""Prepare training data for language models: filter, deduplicate, search, format and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
