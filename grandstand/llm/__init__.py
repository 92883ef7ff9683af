"""Operators that turn raw documents, conversations and embeddings into training data."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
